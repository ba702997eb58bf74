WITH shared_out AS (
    SELECT *, deaths * sum(deaths) FILTER (cause LIKE 'R%') OVER report_band
        / nullif(sum(deaths) FILTER (cause NOT LIKE 'R%') OVER report_band, 0) AS received
    FROM (
        SELECT country, admin1, subdiv, year, list, cause, sex, band, coalesce(max(deaths), 0) AS deaths
        FROM death_cells WHERE icd_code = 10 AND cause <> 'AAA' AND band > 1 GROUP BY ALL
    )
    WINDOW report_band AS (PARTITION BY country, admin1, subdiv, year, list, sex, band)
)
SELECT country, admin1, subdiv, year, list, cause, sex, sum(deaths)::BIGINT AS reported_deaths,
    sum(deaths + coalesce(received, 0)) AS adjusted_deaths
FROM shared_out WHERE cause NOT LIKE 'R%' GROUP BY ALL
