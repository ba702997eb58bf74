SELECT * FROM warehouse ORDER BY year, sex, age_group_category, cause_code
