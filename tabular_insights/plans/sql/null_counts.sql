SELECT count(*) - count(PassengerId) AS PassengerId, count(*) - count(Survived) AS Survived,
       count(*) - count(Pclass) AS Pclass, count(*) - count(Name) AS Name, count(*) - count(Sex) AS Sex,
       count(*) - count(Age) AS Age, count(*) - count(SibSp) AS SibSp, count(*) - count(Parch) AS Parch,
       count(*) - count(Ticket) AS Ticket, count(*) - count(Fare) AS Fare, count(*) - count(Cabin) AS Cabin,
       count(*) - count(Embarked) AS Embarked
FROM passengers
