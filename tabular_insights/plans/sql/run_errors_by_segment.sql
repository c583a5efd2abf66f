WITH l AS (SELECT PassengerId, TRY_CAST(trim(Survived) AS DOUBLE) AS label FROM outcomes),
     p AS (SELECT run_id, PassengerId, TRY_CAST(trim(Survived_Prediction) AS DOUBLE) AS prediction FROM submissions),
     s AS (SELECT PassengerId, min(Pclass) AS Pclass, min(Sex) AS Sex FROM unlabelled_passengers GROUP BY PassengerId)
SELECT run_id, Pclass, Sex, count(*) AS n_pairs, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS false_survivors,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS missed_survivors
FROM l JOIN p USING (PassengerId) LEFT JOIN s USING (PassengerId)
WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY run_id, Pclass, Sex
