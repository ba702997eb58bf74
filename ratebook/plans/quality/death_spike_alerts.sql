WITH yearly AS (
    SELECT country, admin1, subdiv, sex, cause, calendar_year AS year, max(counts[1]) AS deaths FROM death_rows
    WHERE icd_code = 10 AND country IS NOT NULL AND cause IS NOT NULL AND calendar_year IS NOT NULL
        AND counts[1] IS NOT NULL
    GROUP BY ALL
), centred AS (
    SELECT *, median(deaths::DOUBLE) OVER series AS median_deaths FROM yearly
    WINDOW series AS (PARTITION BY country, admin1, subdiv, sex, cause)
    QUALIFY count(*) OVER series >= 7
)
SELECT *, median(abs(deaths - median_deaths)) OVER (PARTITION BY country, admin1, subdiv, sex, cause) AS deviation
FROM centred QUALIFY deaths >= 20 AND deaths > 2 * median_deaths AND deaths > median_deaths + 5 * deviation
