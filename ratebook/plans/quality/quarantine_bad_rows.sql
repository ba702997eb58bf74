SELECT icd_code, country, admin1, subdiv, year, list, cause, sex,
    concat_ws(',',
        CASE WHEN NOT EXISTS (FROM country_codes AS c WHERE c.country = d.country) THEN 'country' END,
        CASE WHEN calendar_year IS NULL THEN 'year' END,
        CASE WHEN sex IS NULL OR sex NOT IN ('1', '2', '9') THEN 'sex' END,
        CASE WHEN cause IS NULL OR NOT regexp_full_match(cause, '[0-9A-Z]{3,4}') THEN 'cause' END,
        CASE WHEN bad_columns <> '' THEN 'count' END) AS reasons,
    bad_columns
FROM (
    SELECT *, coalesce(array_to_string([
        CASE WHEN i <= 26 THEN 'deaths' || i ELSE 'im_deaths' || (i - 26) END
        FOR i IN range(1, 31) IF texts[i] IS NOT NULL AND counts[i] IS NULL
    ], ','), '') AS bad_columns
    FROM death_rows
) AS d
WHERE reasons <> ''
