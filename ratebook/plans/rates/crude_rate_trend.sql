SELECT country, year, sex, deaths, residents AS population, 100000 * deaths / residents AS rate,
    100000 * sum(deaths) OVER pool / sum(residents) OVER pool AS pooled_rate, count(*) OVER pool::INT AS pooled_years,
    rank() OVER (PARTITION BY year, sex ORDER BY rate DESC)::INT AS country_rank
FROM national_all_causes WHERE band = 1 AND deaths IS NOT NULL AND residents > 0
WINDOW pool AS (PARTITION BY country, sex ORDER BY year RANGE 2 PRECEDING)
