SELECT o.PassengerId, s.run_id, o.Survived, s.Survived_Prediction
FROM outcomes o JOIN submissions s ON o.PassengerId = s.PassengerId
