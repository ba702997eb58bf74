SELECT country, year, sex, band::VARCHAR AS age_group, text AS population FROM population_cells
