SELECT calendar_year AS year, sex, category AS age_group_category, cause_code, sum(c.deaths)::BIGINT AS deaths,
    count(DISTINCT country) FILTER (c.deaths > 0) AS countries
FROM death_cells AS c
WHERE icd_code = 10 AND country IS NOT NULL AND sex IS NOT NULL AND calendar_year IS NOT NULL AND cause <> 'AAA'
    AND category IS NOT NULL AND c.deaths IS NOT NULL
GROUP BY CUBE (calendar_year, sex, category, cause_code)
HAVING count(*) > 0
