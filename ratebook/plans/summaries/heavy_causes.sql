SELECT band, cause, sum(total) OVER (PARTITION BY band)::BIGINT AS band_deaths, total::BIGINT AS deaths_estimate
FROM (SELECT band, cause, sum(deaths) AS total FROM death_cells WHERE icd_code = 10 AND cause <> 'AAA' GROUP BY ALL)
QUALIFY total > 0 AND 100 * total >= band_deaths
