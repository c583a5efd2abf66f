WITH titled AS (
  SELECT Survived, lower(trim(regexp_extract(Name, '^[^,]*,([^.]*)\.', 1, 's'), ' ' || chr(9) || chr(10) || chr(13))) AS honorific
  FROM passengers
)
SELECT CASE honorific WHEN 'mr' THEN 'Mr' WHEN 'mrs' THEN 'Mrs' WHEN 'miss' THEN 'Miss' WHEN 'master' THEN 'Master' ELSE 'Other' END AS Title,
       round(100 * avg(Survived), 2) AS SurvivalRate, count(*) AS TotalPassengers
FROM titled GROUP BY 1
