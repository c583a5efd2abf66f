SELECT Sex, count(*) AS n_rows, CAST(row_number() OVER (ORDER BY count(*) DESC, Sex) - 1 AS DOUBLE) AS SexIndex
FROM passengers WHERE Sex IS NOT NULL GROUP BY Sex
