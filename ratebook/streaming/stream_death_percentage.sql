SELECT year, sex, d.warehouse_category AS age_group_category, cause_code,
    (sum(d.number) / nullif(sum(p.number), 0) * 100)::FLOAT AS death_percentage
FROM death_cells AS d JOIN population_cells AS p USING (country, year, sex, band)
WHERE icd_code = 10 AND cause <> 'AAA' GROUP BY ALL
