WITH running AS (
    SELECT *, sum(n) OVER (series ORDER BY band) / sum(n) OVER series AS reached
    FROM (
        SELECT country, sex, cause, band, sum(deaths) AS n FROM death_cells
        WHERE icd_code = 10 AND country IS NOT NULL AND sex IS NOT NULL AND cause IS NOT NULL
            AND band BETWEEN 2 AND 25 AND deaths > 0
        GROUP BY ALL
    )
    WINDOW series AS (PARTITION BY country, sex, cause)
)
SELECT country, sex, cause, sum(n)::BIGINT AS deaths, min(band) FILTER (reached >= 0.25) AS lower_band,
    min(band) FILTER (reached >= 0.5) AS median_band, min(band) FILTER (reached >= 0.75) AS upper_band,
    first(band ORDER BY n DESC, band) AS peak_band
FROM running GROUP BY ALL
