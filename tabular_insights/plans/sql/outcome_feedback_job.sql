WITH labels AS (
  SELECT DISTINCT PassengerId, TRY_CAST(regexp_replace(Survived, '^\s+|\s+$', '', 'g') AS DOUBLE) AS label FROM outcomes)
SELECT DISTINCT *, false AS from_outcome FROM passengers
UNION ALL
SELECT DISTINCT u.PassengerId, label::INT AS Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, true
FROM unlabelled_passengers u JOIN labels USING (PassengerId)
WHERE label IN (0, 1) AND u.PassengerId NOT IN (SELECT PassengerId FROM passengers)
