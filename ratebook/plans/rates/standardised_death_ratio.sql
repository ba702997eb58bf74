SELECT country, cause, sum(deaths)::BIGINT AS observed, sum(residents * common_rate) AS expected,
    observed / nullif(expected, 0) AS death_ratio
FROM (
    SELECT *, sum(deaths) OVER stratum / sum(residents) OVER stratum AS common_rate FROM complete_groups
    WINDOW stratum AS (PARTITION BY year, sex, cause, age_from)
)
GROUP BY country, cause
