WITH known AS (
    SELECT * FROM national_residents WHERE residents IS NOT NULL
), gaps AS (
    SELECT DISTINCT country, year, sex, band FROM national_cells ANTI JOIN known USING (country, year, sex, band)
), bracketed AS (
    SELECT country, g.year, sex, band,
        max(k.year) FILTER (k.year < g.year) AS year_before, min(k.year) FILTER (k.year > g.year) AS year_after,
        arg_max(residents, k.year) FILTER (k.year < g.year) AS earlier,
        arg_min(residents, k.year) FILTER (k.year > g.year) AS later
    FROM gaps AS g LEFT JOIN known AS k USING (country, sex, band) GROUP BY ALL
)
SELECT * EXCLUDE (earlier, later),
    coalesce((earlier * (year_after - year) + later * (year - year_before)) / (year_after - year_before),
        earlier, later) AS estimate,
    ['none', 'carried', 'interpolated'][1 + list_count([earlier, later])] AS method
FROM bracketed
