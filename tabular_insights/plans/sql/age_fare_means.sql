SELECT avg(CASE WHEN NOT isnan(Age) THEN Age END) AS age_mean,
       avg(CASE WHEN NOT isnan(Fare) THEN Fare END) AS fare_mean
FROM passengers
