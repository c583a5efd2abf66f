WITH known AS (SELECT DISTINCT PassengerId, Ticket, Survived FROM passengers),
     members AS (SELECT PassengerId, Ticket, Survived FROM known
                 UNION ALL
                 SELECT DISTINCT PassengerId, Ticket, NULL FROM unlabelled_passengers
                 WHERE PassengerId NOT IN (SELECT PassengerId FROM known)),
     parties AS (SELECT Ticket, count(*) AS n, count(Survived) AS n_known, sum(Survived) AS n_survived
                 FROM members GROUP BY Ticket)
SELECT PassengerId, n AS PartySize, n_known - (Survived IS NOT NULL)::INT AS LabelledOthers,
       CASE WHEN n_known > (Survived IS NOT NULL)::INT
            THEN (n_survived - coalesce(Survived, 0)) / (n_known - (Survived IS NOT NULL)::INT) END AS OthersSurvivalRate
FROM members JOIN parties USING (Ticket)
