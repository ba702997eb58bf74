SELECT country, warehouse_year AS year, sex, warehouse_category AS age_group_category, cause_code,
    (sum(deaths) / nullif(sum(residents), 0) * 100)::FLOAT AS death_percentage
FROM cleaned_set WHERE cause <> 'AAA' GROUP BY ALL
