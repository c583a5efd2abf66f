WITH pairs AS (
  SELECT s.run_id, o.Survived, s.Survived_Prediction,
         CASE WHEN regexp_full_match(regexp_replace(o.Survived, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(o.Survived, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS label,
         CASE WHEN regexp_full_match(regexp_replace(s.Survived_Prediction, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s.Survived_Prediction, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS prediction
  FROM outcomes o JOIN submissions s ON o.PassengerId = s.PassengerId
)
SELECT run_id, label, prediction, count(*) AS n_pairs FROM pairs
WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY run_id, label, prediction
