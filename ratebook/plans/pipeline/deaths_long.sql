SELECT country, year, list, cause, sex, icd_code,
    CASE WHEN place <= 26 THEN place::VARCHAR ELSE 'IM' || (place - 26) END AS age_group, texts[place] AS death_count
FROM (SELECT *, unnest(range(1, 31)) AS place FROM death_rows)
