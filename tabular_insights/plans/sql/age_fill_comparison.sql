WITH known AS (SELECT PassengerId % 5 AS fold, Pclass, Sex, Age FROM passengers WHERE Age IS NOT NULL AND NOT isnan(Age)),
folds AS (SELECT DISTINCT fold FROM known),
overall AS (SELECT f.fold, avg(k.Age) AS mean FROM folds f JOIN known k ON k.fold <> f.fold GROUP BY f.fold),
grouped AS (
  SELECT f.fold, k.Pclass, k.Sex, avg(k.Age) AS mean, quantile_disc(k.Age, 0.5) AS median
  FROM folds f JOIN known k ON k.fold <> f.fold GROUP BY ALL
),
estimates AS (
  SELECT k.Age, o.mean, coalesce(g.mean, o.mean) AS group_mean, coalesce(g.median, o.mean) AS group_median
  FROM known k JOIN overall o USING (fold) LEFT JOIN grouped g USING (fold, Pclass, Sex)
),
errors AS (
  SELECT 'mean' AS method, abs(mean - Age) AS error FROM estimates
  UNION ALL SELECT 'group_mean', abs(group_mean - Age) FROM estimates
  UNION ALL SELECT 'group_median', abs(group_median - Age) FROM estimates
)
SELECT method, avg(error) AS mean_error, sqrt(avg(error * error)) AS rms_error FROM errors GROUP BY method
