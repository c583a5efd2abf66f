SELECT count(*) AS rows, count(DISTINCT PassengerId) AS distinct_ids FROM passengers
