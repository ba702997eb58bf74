WITH sizes AS (
    SELECT *,
        (SELECT count(*) FROM population AS p WHERE p.country = d.country AND p.year = d.year AND p.sex = d.sex)
            AS population_rows,
        (SELECT count(*) FROM country_codes AS c WHERE c.country = d.country) AS name_rows
    FROM (
        SELECT country, year, sex, count(*) AS death_rows,
            coalesce(sum(counts[1]) FILTER (cause <> 'AAA'), 0)::BIGINT AS reported_deaths
        FROM death_rows GROUP BY ALL
    ) AS d
)
SELECT * EXCLUDE (reported_deaths), 26 * death_rows * population_rows * name_rows AS joined_rows,
    CASE WHEN population_rows = 0 THEN 'no_population' WHEN name_rows = 0 THEN 'no_name'
         WHEN population_rows * name_rows > 1 THEN 'multiplied' ELSE 'ok' END AS status,
    reported_deaths
FROM sizes
