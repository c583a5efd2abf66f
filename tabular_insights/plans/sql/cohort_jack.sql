WITH m AS (SELECT avg(CASE WHEN NOT isnan(Age) THEN Age END) AS age_mean FROM passengers)
SELECT count(*) FILTER (WHERE (COALESCE(CASE WHEN NOT isnan(Age) THEN Age END, m.age_mean) IS NULL OR (COALESCE(CASE WHEN NOT isnan(Age) THEN Age END, m.age_mean) >= 19 AND COALESCE(CASE WHEN NOT isnan(Age) THEN Age END, m.age_mean) < 21)) AND Parch = 0 AND SibSp = 0 AND Sex = 'male' AND Pclass = 3 AND Survived = 0) AS filled_count,
       count(*) FILTER (WHERE (Age IS NULL OR (Age >= 19 AND Age < 21)) AND Parch = 0 AND SibSp = 0 AND Sex = 'male' AND Pclass = 3 AND Survived = 0) AS raw_count
FROM passengers CROSS JOIN m
