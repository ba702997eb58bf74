WITH cells AS (
    SELECT country, calendar_year AS year, sex, cause_code, category, sum(deaths)::BIGINT AS n FROM death_cells
    WHERE icd_code = 10 AND country IS NOT NULL AND sex IS NOT NULL AND calendar_year IS NOT NULL AND cause <> 'AAA'
        AND category IS NOT NULL AND deaths IS NOT NULL
    GROUP BY ALL
)
SELECT country, year, sex, cause_code, category AS age_group_category,
    CASE WHEN n NOT BETWEEN 1 AND 4 THEN n END AS deaths, n BETWEEN 1 AND 4 AS hidden,
    CASE WHEN NOT bool_or(n BETWEEN 1 AND 4) OVER one_cause THEN sum(n) OVER one_cause END::BIGINT AS all_ages
FROM cells WINDOW one_cause AS (PARTITION BY country, year, sex, cause_code)
