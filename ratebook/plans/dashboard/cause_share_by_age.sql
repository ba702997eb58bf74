SELECT *, deaths / sum(deaths) OVER category AS share,
    sum(deaths) OVER (category ORDER BY deaths DESC, cause_code) / sum(deaths) OVER category AS running_share
FROM (
    SELECT country, category AS age_group_category, cause_code, sum(deaths)::BIGINT AS deaths FROM death_cells
    WHERE icd_code = 10 AND country IS NOT NULL AND cause <> 'AAA' AND category IS NOT NULL AND deaths > 0
    GROUP BY ALL
)
WINDOW category AS (PARTITION BY country, age_group_category)
