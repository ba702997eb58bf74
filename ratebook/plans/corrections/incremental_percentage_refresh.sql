WITH corrected_cells AS (
    SELECT country, year, sex, cause, unnest(range(1, 27)) AS band, unnest(texts) AS death_text
    FROM (
        SELECT *, list_value(*COLUMNS('^deaths[0-9]+$')) AS texts
        FROM (FROM merged_deaths UNION ALL BY NAME FROM deaths WHERE icd_code < 10)
    )
)
SELECT country, warehouse_year AS year, sex, warehouse_category AS age_group_category,
    CASE WHEN length(cause) = 4 THEN left(cause, 3) || '.' || right(cause, 1) ELSE cause END AS cause_code,
    (sum(TRY_CAST(death_text AS DOUBLE))
        FILTER (regexp_full_match(trim(death_text, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
        / nullif(sum(number), 0) * 100)::FLOAT AS death_percentage
FROM corrected_cells JOIN population_cells USING (country, year, sex, band) JOIN country_codes USING (country)
WHERE cause <> 'AAA' GROUP BY ALL
