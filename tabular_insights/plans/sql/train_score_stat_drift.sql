WITH stats AS (
  SELECT 'train' AS side, 'age_mean' AS statistic, avg(CASE WHEN NOT isnan(Age) THEN Age END) AS value FROM passengers
  UNION ALL SELECT 'train', 'fare_mean', avg(CASE WHEN NOT isnan(Fare) THEN Fare END) FROM passengers
  UNION ALL SELECT 'train', 'sex_index:' || Sex, CAST(row_number() OVER (ORDER BY count(*) DESC, Sex) - 1 AS DOUBLE)
    FROM passengers WHERE Sex IS NOT NULL GROUP BY Sex
  UNION ALL SELECT 'score', 'age_mean', avg(CASE WHEN NOT isnan(Age) THEN Age END) FROM unlabelled_passengers
  UNION ALL SELECT 'score', 'fare_mean', avg(CASE WHEN NOT isnan(Fare) THEN Fare END) FROM unlabelled_passengers
  UNION ALL SELECT 'score', 'sex_index:' || Sex, CAST(row_number() OVER (ORDER BY count(*) DESC, Sex) - 1 AS DOUBLE)
    FROM unlabelled_passengers WHERE Sex IS NOT NULL GROUP BY Sex
)
SELECT statistic,
       max(value) FILTER (WHERE side = 'train') AS train_value,
       max(value) FILTER (WHERE side = 'score') AS score_value,
       COALESCE(max(value) FILTER (WHERE side = 'train') = max(value) FILTER (WHERE side = 'score'), false) AS same
FROM stats GROUP BY statistic
