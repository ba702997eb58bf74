SELECT *, rank() OVER (PARTITION BY country, admin1, subdiv, year ORDER BY years_lost DESC)::INT AS loss_rank
FROM (
    SELECT country, admin1, subdiv, calendar_year AS year, cause, sum(counts[band])::BIGINT AS early_deaths,
        sum(counts[band] * (75 - CASE WHEN band <= 6 THEN band - 1.5 ELSE 5 * band - 27.5 END)::DOUBLE) AS years_lost
    FROM (SELECT *, unnest(range(2, 21)) AS band FROM (SELECT DISTINCT * FROM death_rows WHERE icd_code = 10))
    WHERE country IS NOT NULL AND calendar_year IS NOT NULL AND cause <> 'AAA' GROUP BY ALL
)
WHERE years_lost > 0
