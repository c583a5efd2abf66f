-- smallest stored age v with at least q*n of the n non-null ages <= v
WITH ages AS (SELECT Age AS v FROM passengers WHERE Age IS NOT NULL AND NOT isnan(Age)),
hist AS (SELECT v, count(*) AS n FROM ages GROUP BY v),
cum AS (SELECT v, sum(n) OVER (ORDER BY v) AS upto, sum(n) OVER () AS total FROM hist),
qs AS (SELECT unnest([0.25, 0.5, 0.75]) AS q)
SELECT q, (SELECT min(v) FROM cum WHERE upto >= q * total) AS value FROM qs ORDER BY q
