WITH labelled AS (SELECT DISTINCT PassengerId FROM outcomes),
run_ids AS (SELECT DISTINCT run_id, PassengerId FROM submissions)
SELECT s.run_id, count(*) AS rows, count(DISTINCT s.PassengerId) AS distinct_ids,
       count(*) - count(DISTINCT s.PassengerId) AS repeated_rows,
       count(*) FILTER (WHERE s.Survived_Prediction IS NULL) AS null_predictions,
       (SELECT count(*) FROM run_ids r WHERE r.run_id = s.run_id AND r.PassengerId NOT IN (SELECT PassengerId FROM labelled)) AS ids_without_label,
       (SELECT count(*) FROM labelled l WHERE l.PassengerId NOT IN (SELECT PassengerId FROM run_ids r WHERE r.run_id = s.run_id)) AS labels_without_prediction
FROM submissions s GROUP BY s.run_id
