WITH parsed AS (
  SELECT run_id, PassengerId, max(CASE WHEN regexp_full_match(trim(Survived_Prediction), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                       THEN CAST(trim(Survived_Prediction) AS DOUBLE) END) AS p
  FROM submissions GROUP BY ALL
), base AS (SELECT PassengerId, p AS b FROM parsed WHERE run_id = 1)
SELECT run_id, count(p) AS n_predictions, avg(CASE WHEN p = 1 THEN 1.0 WHEN p IS NOT NULL THEN 0.0 END) AS survivor_share,
       (SELECT avg(CASE WHEN b = 1 THEN 1.0 WHEN b IS NOT NULL THEN 0.0 END) FROM base) AS baseline_share,
       avg(CASE WHEN p IS NULL OR b IS NULL THEN NULL WHEN b = 1 THEN 1.0 ELSE 0.0 END) AS baseline_share_same
FROM parsed LEFT JOIN base USING (PassengerId) GROUP BY run_id
