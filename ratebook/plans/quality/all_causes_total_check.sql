WITH per_band AS (
    SELECT icd_code, country, admin1, subdiv, year, list, sex, band, count(*) FILTER (cause = 'AAA') AS total_rows,
        max(counts[band]) FILTER (cause = 'AAA') AS stated,
        coalesce(sum(counts[band]) FILTER (cause IS DISTINCT FROM 'AAA'), 0)::BIGINT AS summed
    FROM (SELECT *, unnest(range(1, 27)) AS band FROM (SELECT DISTINCT * FROM death_rows)) GROUP BY ALL
)
SELECT icd_code, country, admin1, subdiv, year, list, sex,
    max(stated) FILTER (band = 1) AS stated_total, max(summed) FILTER (band = 1) AS summed_total,
    count(*) FILTER (stated <> summed)::INT AS bands_off,
    CASE WHEN max(total_rows) = 0 THEN 'no_total' WHEN bands_off > 0 THEN 'mismatch' ELSE 'ok' END AS status
FROM per_band GROUP BY icd_code, country, admin1, subdiv, year, list, sex
