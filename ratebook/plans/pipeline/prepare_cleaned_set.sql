SELECT country, year, sex, band::VARCHAR AS age_group, list, cause, icd_code,
    death_text AS death_count, population_text AS population, name AS country_name
FROM selected_set
