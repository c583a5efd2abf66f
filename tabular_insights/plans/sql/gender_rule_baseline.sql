WITH ok AS (SELECT 0 AS run_id, CAST(Survived AS DOUBLE) AS label,
                   CASE WHEN Sex = 'female' THEN 1.0 ELSE 0.0 END AS prediction FROM passengers), per_class AS (
  SELECT run_id, label AS c, count(*) AS n_c, count(*) FILTER (WHERE label = prediction) AS tp_c
  FROM ok GROUP BY run_id, label
), per_pred AS (
  SELECT run_id, prediction AS c, count(*) AS p_c FROM ok GROUP BY run_id, prediction
), m AS (
  SELECT k.run_id, sum(k.n_c) AS n, sum(k.tp_c) AS tp,
         sum(CASE WHEN COALESCE(p.p_c, 0) > 0 THEN k.n_c * k.tp_c / p.p_c ELSE 0 END) AS wp,
         sum(CASE WHEN k.n_c + COALESCE(p.p_c, 0) > 0 THEN k.n_c * 2.0 * k.tp_c / (k.n_c + COALESCE(p.p_c, 0)) ELSE 0 END) AS wf
  FROM per_class k LEFT JOIN per_pred p ON k.run_id = p.run_id AND k.c = p.c GROUP BY k.run_id
)
SELECT COALESCE(m.n, 0) AS n_pairs, CAST(m.tp AS DOUBLE) / m.n AS accuracy, m.wp / m.n AS weighted_precision,
       CAST(m.tp AS DOUBLE) / m.n AS weighted_recall, m.wf / m.n AS weighted_f1
FROM (SELECT 0 AS run_id) r LEFT JOIN m ON r.run_id = m.run_id
