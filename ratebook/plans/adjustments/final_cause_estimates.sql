WITH national AS (
    SELECT * FROM merged_deaths
    WHERE country IS NOT NULL AND admin1 IS NULL AND subdiv IS NULL AND list IS NOT NULL AND cause IS NOT NULL
        AND regexp_full_match(year, '[0-9]{4}')
), best_lists AS (
    SELECT country, year, list, count(DISTINCT cause) AS causes FROM national GROUP BY country, year, list
    QUALIFY row_number() OVER (PARTITION BY country, year ORDER BY causes DESC, list DESC) = 1
), texts AS (
    SELECT country, year, sex, cause, unnest(range(1, 27)) AS band,
        unnest(list_value(*COLUMNS('^deaths[0-9]+$'))) AS text
    FROM national JOIN best_lists USING (country, year, list) WHERE sex IN ('1', '2') AND cause <> 'AAA'
), cells AS (
    SELECT country, TRY_CAST(year AS INT) AS year, sex, cause, band, age_from, category,
        max(CASE WHEN regexp_full_match(trim(text, ' '), '[0-9]{1,10}') THEN TRY_CAST(text AS BIGINT) ELSE 0 END) AS n
    FROM texts JOIN bands USING (band) WHERE band > 1 GROUP BY ALL
), aged AS (
    SELECT *, CASE WHEN n > 0
        THEN n + n / sum(n) FILTER (band < 26) OVER one_cause * sum(n) FILTER (band = 26) OVER one_cause END AS placed
    FROM cells WINDOW one_cause AS (PARTITION BY country, year, sex, cause)
), adjusted AS (
    SELECT *, placed * sum(placed) OVER one_age / sum(placed) FILTER (cause NOT LIKE 'R%') OVER one_age AS spread
    FROM aged WHERE band < 26 AND n > 0 WINDOW one_age AS (PARTITION BY country, year, sex, age_from)
), known AS (
    SELECT country, year, sex, age_from, sum(residents) AS residents FROM national_residents
    WHERE residents IS NOT NULL GROUP BY ALL
), bracketed AS (
    SELECT country, g.year, sex, age_from, category,
        max(k.year) FILTER (k.year <= g.year) AS year_before, min(k.year) FILTER (k.year > g.year) AS year_after,
        arg_max(residents, k.year) FILTER (k.year <= g.year) AS earlier,
        arg_min(residents, k.year) FILTER (k.year > g.year) AS later
    FROM (SELECT DISTINCT country, year, sex, age_from, category FROM cells WHERE band < 26) AS g
    LEFT JOIN known AS k USING (country, sex, age_from) GROUP BY ALL
), filled AS (
    SELECT *, coalesce((earlier * (year_after - year) + later * (year - year_before)) / (year_after - year_before),
        earlier, later) AS estimate
    FROM bracketed
), residents AS (
    SELECT country, year, sex, category, CASE WHEN bool_and(estimate IS NOT NULL) THEN sum(estimate) END AS population
    FROM filled GROUP BY ALL
)
SELECT country, year, sex, category AS age_group_category, cause, sum(n)::BIGINT AS reported_deaths,
    sum(spread) AS adjusted_deaths, population, 100000 * sum(spread) / nullif(population, 0) AS rate
FROM adjusted JOIN residents USING (country, year, sex, category) WHERE cause NOT LIKE 'R%'
GROUP BY country, year, sex, category, cause, population
