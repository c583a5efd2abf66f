-- age distribution of the raw table (population skewness)
SELECT count(*) AS Count,
       round(avg(a), 2) AS Mean,
       round(quantile_disc(a, 0.5), 2) AS Median,
       round(stddev_samp(a), 2) AS StdDev,
       round(CASE WHEN count(a) > 2 AND var_pop(a) > 0
                  THEN skewness(a) * (count(a) - 2) / sqrt(count(a) * (count(a) - 1))
                  WHEN count(a) = 2 AND var_pop(a) > 0 THEN 0.0 END, 2) AS Skewness
FROM (SELECT *, CASE WHEN NOT isnan(Age) THEN Age END AS a FROM passengers) t
