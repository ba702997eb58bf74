WITH reported AS (
    SELECT *, calendar_year - dense_rank() OVER (PARTITION BY country ORDER BY calendar_year) AS run,
        EXISTS (FROM population AS p WHERE p.country = d.country AND p.year = d.year) AS has_population
    FROM (SELECT DISTINCT country, year, calendar_year, icd_code FROM death_rows) AS d
    WHERE country IS NOT NULL AND calendar_year IS NOT NULL
)
SELECT country, min(calendar_year) AS first_year, max(calendar_year) AS last_year,
    first_year - lag(last_year) OVER (PARTITION BY country ORDER BY run) - 1 AS gap_before,
    array_to_string(list_sort(list(DISTINCT icd_code)), ',') AS revisions,
    count(DISTINCT year) FILTER (has_population)::INT AS years_with_population
FROM reported GROUP BY country, run
