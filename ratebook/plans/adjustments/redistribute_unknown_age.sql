WITH cells AS (
    SELECT country, calendar_year AS year, sex, cause, band, category, coalesce(deaths, 0) AS deaths FROM death_cells
    WHERE icd_code = 10 AND country IS NOT NULL AND sex IS NOT NULL AND calendar_year IS NOT NULL AND cause <> 'AAA'
), patterns AS (
    SELECT cause, sex, category, sum(deaths) / nullif(sum(sum(deaths)) OVER (PARTITION BY cause, sex), 0) AS share
    FROM cells WHERE category IS NOT NULL GROUP BY cause, sex, category
), known AS (
    SELECT country, year, sex, category, sum(deaths)::BIGINT AS known_deaths FROM cells GROUP BY ALL
), assigned AS (
    SELECT country, year, sex, p.category, coalesce(sum(deaths * share), 0) AS assigned_deaths
    FROM cells JOIN patterns AS p USING (cause, sex) WHERE band = 26 GROUP BY ALL
)
SELECT country, year, sex, category AS age_group_category, known_deaths, assigned_deaths
FROM known JOIN assigned USING (country, year, sex, category)
