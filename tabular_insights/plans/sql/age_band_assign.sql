SELECT PassengerId, Age, CASE WHEN Age > 100 THEN '100+'
            WHEN Age > 0 THEN CASE WHEN Age <= 10 THEN '0-10'
                                   ELSE CAST(CAST(ceil(Age / 10) * 10 - 9 AS INTEGER) AS VARCHAR) || '-' || CAST(CAST(ceil(Age / 10) * 10 AS INTEGER) AS VARCHAR) END END AS AgeGroup FROM passengers
