WITH fill AS (
  SELECT avg(CASE WHEN NOT isnan(Age) THEN Age END) AS age_mean,
         avg(CASE WHEN NOT isnan(Fare) THEN Fare END) AS fare_mean
  FROM passengers
), sex_rank AS (
  SELECT Sex, CAST(row_number() OVER (ORDER BY count(*) DESC, Sex) - 1 AS DOUBLE) AS SexIndex
  FROM passengers WHERE Sex IS NOT NULL GROUP BY Sex
), prepared AS (
  SELECT p.PassengerId, p.Survived, CAST(p.Pclass AS DOUBLE) AS Pclass, p.Name, p.Sex,
         COALESCE(CASE WHEN NOT isnan(p.Age) THEN p.Age END, fill.age_mean) AS Age,
         p.SibSp, p.Parch, p.Ticket,
         COALESCE(CASE WHEN NOT isnan(p.Fare) THEN p.Fare END, fill.fare_mean) AS Fare,
         p.Cabin, p.Embarked, s.SexIndex,
         CAST(p.SibSp AS DOUBLE) + CAST(p.Parch AS DOUBLE) + 1 AS FamilySize
  FROM passengers p CROSS JOIN fill LEFT JOIN sex_rank s ON p.Sex = s.Sex
)
SELECT AgeGroup, round(avg(Fare), 2) AS AverageFare, round(100 * avg(Survived), 2) AS SurvivalPercentage, count(*) AS TotalPassengers FROM (SELECT *, CASE WHEN Age > 100 THEN '100+'
            WHEN Age > 0 THEN CASE WHEN Age <= 10 THEN '0-10'
                                   ELSE CAST(CAST(ceil(Age / 10) * 10 - 9 AS INTEGER) AS VARCHAR) || '-' || CAST(CAST(ceil(Age / 10) * 10 AS INTEGER) AS VARCHAR) END END AS AgeGroup FROM prepared) b GROUP BY AgeGroup ORDER BY AgeGroup NULLS FIRST
