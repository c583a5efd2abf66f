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
SELECT 'Survived' AS column_a, 'Pclass' AS column_b, CASE WHEN var_pop(CAST(Survived AS DOUBLE)) > 0 AND var_pop(CAST(Pclass AS DOUBLE)) > 0 THEN corr(CAST(Survived AS DOUBLE), CAST(Pclass AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'Survived' AS column_a, 'SexIndex' AS column_b, CASE WHEN var_pop(CAST(Survived AS DOUBLE)) > 0 AND var_pop(CAST(SexIndex AS DOUBLE)) > 0 THEN corr(CAST(Survived AS DOUBLE), CAST(SexIndex AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'Survived' AS column_a, 'Age' AS column_b, CASE WHEN var_pop(CAST(Survived AS DOUBLE)) > 0 AND var_pop(CAST(Age AS DOUBLE)) > 0 THEN corr(CAST(Survived AS DOUBLE), CAST(Age AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'Survived' AS column_a, 'Fare' AS column_b, CASE WHEN var_pop(CAST(Survived AS DOUBLE)) > 0 AND var_pop(CAST(Fare AS DOUBLE)) > 0 THEN corr(CAST(Survived AS DOUBLE), CAST(Fare AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'Survived' AS column_a, 'SibSp' AS column_b, CASE WHEN var_pop(CAST(Survived AS DOUBLE)) > 0 AND var_pop(CAST(SibSp AS DOUBLE)) > 0 THEN corr(CAST(Survived AS DOUBLE), CAST(SibSp AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'Survived' AS column_a, 'Parch' AS column_b, CASE WHEN var_pop(CAST(Survived AS DOUBLE)) > 0 AND var_pop(CAST(Parch AS DOUBLE)) > 0 THEN corr(CAST(Survived AS DOUBLE), CAST(Parch AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'Survived' AS column_a, 'FamilySize' AS column_b, CASE WHEN var_pop(CAST(Survived AS DOUBLE)) > 0 AND var_pop(CAST(FamilySize AS DOUBLE)) > 0 THEN corr(CAST(Survived AS DOUBLE), CAST(FamilySize AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'Pclass' AS column_a, 'SexIndex' AS column_b, CASE WHEN var_pop(CAST(Pclass AS DOUBLE)) > 0 AND var_pop(CAST(SexIndex AS DOUBLE)) > 0 THEN corr(CAST(Pclass AS DOUBLE), CAST(SexIndex AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'Pclass' AS column_a, 'Age' AS column_b, CASE WHEN var_pop(CAST(Pclass AS DOUBLE)) > 0 AND var_pop(CAST(Age AS DOUBLE)) > 0 THEN corr(CAST(Pclass AS DOUBLE), CAST(Age AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'Pclass' AS column_a, 'Fare' AS column_b, CASE WHEN var_pop(CAST(Pclass AS DOUBLE)) > 0 AND var_pop(CAST(Fare AS DOUBLE)) > 0 THEN corr(CAST(Pclass AS DOUBLE), CAST(Fare AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'Pclass' AS column_a, 'SibSp' AS column_b, CASE WHEN var_pop(CAST(Pclass AS DOUBLE)) > 0 AND var_pop(CAST(SibSp AS DOUBLE)) > 0 THEN corr(CAST(Pclass AS DOUBLE), CAST(SibSp AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'Pclass' AS column_a, 'Parch' AS column_b, CASE WHEN var_pop(CAST(Pclass AS DOUBLE)) > 0 AND var_pop(CAST(Parch AS DOUBLE)) > 0 THEN corr(CAST(Pclass AS DOUBLE), CAST(Parch AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'Pclass' AS column_a, 'FamilySize' AS column_b, CASE WHEN var_pop(CAST(Pclass AS DOUBLE)) > 0 AND var_pop(CAST(FamilySize AS DOUBLE)) > 0 THEN corr(CAST(Pclass AS DOUBLE), CAST(FamilySize AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'SexIndex' AS column_a, 'Age' AS column_b, CASE WHEN var_pop(CAST(SexIndex AS DOUBLE)) > 0 AND var_pop(CAST(Age AS DOUBLE)) > 0 THEN corr(CAST(SexIndex AS DOUBLE), CAST(Age AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'SexIndex' AS column_a, 'Fare' AS column_b, CASE WHEN var_pop(CAST(SexIndex AS DOUBLE)) > 0 AND var_pop(CAST(Fare AS DOUBLE)) > 0 THEN corr(CAST(SexIndex AS DOUBLE), CAST(Fare AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'SexIndex' AS column_a, 'SibSp' AS column_b, CASE WHEN var_pop(CAST(SexIndex AS DOUBLE)) > 0 AND var_pop(CAST(SibSp AS DOUBLE)) > 0 THEN corr(CAST(SexIndex AS DOUBLE), CAST(SibSp AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'SexIndex' AS column_a, 'Parch' AS column_b, CASE WHEN var_pop(CAST(SexIndex AS DOUBLE)) > 0 AND var_pop(CAST(Parch AS DOUBLE)) > 0 THEN corr(CAST(SexIndex AS DOUBLE), CAST(Parch AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'SexIndex' AS column_a, 'FamilySize' AS column_b, CASE WHEN var_pop(CAST(SexIndex AS DOUBLE)) > 0 AND var_pop(CAST(FamilySize AS DOUBLE)) > 0 THEN corr(CAST(SexIndex AS DOUBLE), CAST(FamilySize AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'Age' AS column_a, 'Fare' AS column_b, CASE WHEN var_pop(CAST(Age AS DOUBLE)) > 0 AND var_pop(CAST(Fare AS DOUBLE)) > 0 THEN corr(CAST(Age AS DOUBLE), CAST(Fare AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'Age' AS column_a, 'SibSp' AS column_b, CASE WHEN var_pop(CAST(Age AS DOUBLE)) > 0 AND var_pop(CAST(SibSp AS DOUBLE)) > 0 THEN corr(CAST(Age AS DOUBLE), CAST(SibSp AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'Age' AS column_a, 'Parch' AS column_b, CASE WHEN var_pop(CAST(Age AS DOUBLE)) > 0 AND var_pop(CAST(Parch AS DOUBLE)) > 0 THEN corr(CAST(Age AS DOUBLE), CAST(Parch AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'Age' AS column_a, 'FamilySize' AS column_b, CASE WHEN var_pop(CAST(Age AS DOUBLE)) > 0 AND var_pop(CAST(FamilySize AS DOUBLE)) > 0 THEN corr(CAST(Age AS DOUBLE), CAST(FamilySize AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'Fare' AS column_a, 'SibSp' AS column_b, CASE WHEN var_pop(CAST(Fare AS DOUBLE)) > 0 AND var_pop(CAST(SibSp AS DOUBLE)) > 0 THEN corr(CAST(Fare AS DOUBLE), CAST(SibSp AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'Fare' AS column_a, 'Parch' AS column_b, CASE WHEN var_pop(CAST(Fare AS DOUBLE)) > 0 AND var_pop(CAST(Parch AS DOUBLE)) > 0 THEN corr(CAST(Fare AS DOUBLE), CAST(Parch AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'Fare' AS column_a, 'FamilySize' AS column_b, CASE WHEN var_pop(CAST(Fare AS DOUBLE)) > 0 AND var_pop(CAST(FamilySize AS DOUBLE)) > 0 THEN corr(CAST(Fare AS DOUBLE), CAST(FamilySize AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'SibSp' AS column_a, 'Parch' AS column_b, CASE WHEN var_pop(CAST(SibSp AS DOUBLE)) > 0 AND var_pop(CAST(Parch AS DOUBLE)) > 0 THEN corr(CAST(SibSp AS DOUBLE), CAST(Parch AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'SibSp' AS column_a, 'FamilySize' AS column_b, CASE WHEN var_pop(CAST(SibSp AS DOUBLE)) > 0 AND var_pop(CAST(FamilySize AS DOUBLE)) > 0 THEN corr(CAST(SibSp AS DOUBLE), CAST(FamilySize AS DOUBLE)) END AS pearson FROM prepared
UNION ALL
SELECT 'Parch' AS column_a, 'FamilySize' AS column_b, CASE WHEN var_pop(CAST(Parch AS DOUBLE)) > 0 AND var_pop(CAST(FamilySize AS DOUBLE)) > 0 THEN corr(CAST(Parch AS DOUBLE), CAST(FamilySize AS DOUBLE)) END AS pearson FROM prepared
