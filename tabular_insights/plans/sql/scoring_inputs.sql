WITH fill AS (
  SELECT avg(CASE WHEN NOT isnan(Age) THEN Age END) AS age_mean,
         avg(CASE WHEN NOT isnan(Fare) THEN Fare END) AS fare_mean
  FROM unlabelled_passengers
), sex_rank AS (
  SELECT Sex, CAST(row_number() OVER (ORDER BY count(*) DESC, Sex) - 1 AS DOUBLE) AS SexIndex
  FROM unlabelled_passengers WHERE Sex IS NOT NULL GROUP BY Sex
), prepared AS (
  SELECT p.PassengerId, CAST(p.Pclass AS DOUBLE) AS Pclass, p.Name, p.Sex,
         COALESCE(CASE WHEN NOT isnan(p.Age) THEN p.Age END, fill.age_mean) AS Age,
         p.SibSp, p.Parch, p.Ticket,
         COALESCE(CASE WHEN NOT isnan(p.Fare) THEN p.Fare END, fill.fare_mean) AS Fare,
         p.Cabin, p.Embarked, s.SexIndex,
         CAST(p.SibSp AS DOUBLE) + CAST(p.Parch AS DOUBLE) + 1 AS FamilySize
  FROM unlabelled_passengers p CROSS JOIN fill LEFT JOIN sex_rank s ON p.Sex = s.Sex
)
SELECT PassengerId, Pclass, SexIndex, Age, Fare, FamilySize FROM prepared
