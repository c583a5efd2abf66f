SELECT Survived, CASE WHEN regexp_full_match(regexp_replace(Survived, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(Survived, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS parsed, count(*) AS n_rows, count(DISTINCT PassengerId) AS n_ids
FROM outcomes GROUP BY Survived
