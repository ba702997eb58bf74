WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY country, year ORDER BY deaths DESC, cause)::INT AS place
    FROM (
        SELECT country, year, cause, sum(counts[1])::BIGINT AS deaths FROM death_rows
        WHERE icd_code = 10 AND country IS NOT NULL AND year IN ('2010', '2015') AND cause <> 'AAA' AND counts[1] > 0
        GROUP BY ALL
    )
    QUALIFY count(DISTINCT year) OVER (PARTITION BY country) = 2
)
SELECT country, cause, a.deaths AS deaths_2010, b.deaths AS deaths_2015, a.place AS rank_2010, b.place AS rank_2015,
    CASE WHEN coalesce(a.place, 11) > 10 THEN 'entered' WHEN coalesce(b.place, 11) > 10 THEN 'left'
         WHEN b.place < a.place THEN 'up' WHEN b.place > a.place THEN 'down' ELSE 'same' END AS movement
FROM (FROM ranked WHERE year = '2010') AS a FULL JOIN (FROM ranked WHERE year = '2015') AS b USING (country, cause)
WHERE a.place <= 10 OR b.place <= 10
