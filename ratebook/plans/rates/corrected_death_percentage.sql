WITH d AS (
    SELECT country, admin1, subdiv, calendar_year, sex, cause, band, category, max(deaths) AS deaths
    FROM death_cells WHERE icd_code = 10 AND cause <> 'AAA' AND category IS NOT NULL GROUP BY ALL
), p AS (
    SELECT country, admin1, subdiv, calendar_year, sex, band, max(residents) AS residents
    FROM population_cells GROUP BY ALL
)
SELECT country, d.admin1, d.subdiv, calendar_year AS year, sex, category AS age_group_category, cause,
    sum(d.deaths)::BIGINT AS deaths, sum(residents)::BIGINT AS population,
    100 * sum(d.deaths) / sum(residents) AS death_percentage
FROM d JOIN p USING (country, calendar_year, sex, band)
WHERE d.admin1 IS NOT DISTINCT FROM p.admin1 AND d.subdiv IS NOT DISTINCT FROM p.subdiv
    AND d.deaths IS NOT NULL AND residents > 0
GROUP BY ALL
