WITH m AS (SELECT avg(CASE WHEN NOT isnan(Age) THEN Age END) AS age_mean FROM passengers)
SELECT count(*) FILTER (WHERE (COALESCE(CASE WHEN NOT isnan(Age) THEN Age END, m.age_mean) IS NULL OR (COALESCE(CASE WHEN NOT isnan(Age) THEN Age END, m.age_mean) >= 17 AND COALESCE(CASE WHEN NOT isnan(Age) THEN Age END, m.age_mean) < 18)) AND Parch = 1 AND SibSp = 0 AND Sex = 'female' AND Pclass = 1 AND Survived = 1) AS filled_count,
       count(*) FILTER (WHERE (Age IS NULL OR (Age >= 17 AND Age < 18)) AND Parch = 1 AND SibSp = 0 AND Sex = 'female' AND Pclass = 1 AND Survived = 1) AS raw_count
FROM passengers CROSS JOIN m
