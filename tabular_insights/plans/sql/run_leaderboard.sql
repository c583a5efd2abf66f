WITH pairs AS (
  SELECT s.run_id, o.Survived, s.Survived_Prediction,
         CASE WHEN regexp_full_match(regexp_replace(o.Survived, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(o.Survived, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS label,
         CASE WHEN regexp_full_match(regexp_replace(s.Survived_Prediction, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(s.Survived_Prediction, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS prediction
  FROM outcomes o JOIN submissions s ON o.PassengerId = s.PassengerId
), ok AS (SELECT * FROM pairs WHERE label IS NOT NULL AND prediction IS NOT NULL),
acc AS (SELECT run_id, CAST(count(*) FILTER (WHERE label = prediction) AS DOUBLE) / count(*) AS accuracy, count(*) AS n_pairs
        FROM ok GROUP BY run_id)
SELECT CAST(row_number() OVER (ORDER BY accuracy DESC, run_id) AS INTEGER) AS rank, run_id, accuracy, n_pairs
FROM acc ORDER BY accuracy DESC, run_id LIMIT 5
