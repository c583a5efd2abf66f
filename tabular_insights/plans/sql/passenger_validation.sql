SELECT 'age_null' AS rule, count(*) FILTER (WHERE Age IS NULL) AS violations FROM passengers
UNION ALL SELECT 'age_out_of_range', count(*) FILTER (WHERE Age < 0 OR Age > 100) FROM passengers
UNION ALL SELECT 'fare_null', count(*) FILTER (WHERE Fare IS NULL) FROM passengers
UNION ALL SELECT 'fare_negative', count(*) FILTER (WHERE Fare < 0) FROM passengers
UNION ALL SELECT 'sex_unexpected', count(*) FILTER (WHERE Sex IS NULL OR Sex NOT IN ('male', 'female')) FROM passengers
UNION ALL SELECT 'pclass_unexpected', count(*) FILTER (WHERE Pclass IS NULL OR Pclass NOT IN (1, 2, 3)) FROM passengers
UNION ALL SELECT 'embarked_null', count(*) FILTER (WHERE Embarked IS NULL) FROM passengers
UNION ALL SELECT 'embarked_unexpected', count(*) FILTER (WHERE Embarked IS NOT NULL AND Embarked NOT IN ('S', 'C', 'Q')) FROM passengers
UNION ALL SELECT 'family_counts_negative', count(*) FILTER (WHERE SibSp < 0 OR Parch < 0) FROM passengers
UNION ALL SELECT 'repeated_row', COALESCE(sum(c - 1), 0) FROM (
  SELECT count(*) AS c FROM passengers
  GROUP BY PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked) g
