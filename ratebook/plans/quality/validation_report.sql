WITH layouts AS (
    SELECT 'deaths_icd' || unnest([7, 8, 9, 10]) AS table_name,
        ['country', 'year', 'sex', 'list', 'cause'] || ['deaths' || b FOR b IN range(1, 27)]
            || ['im_deaths' || b FOR b IN range(1, 5)] AS names
    UNION ALL SELECT 'population', ['country', 'year', 'sex'] || ['pop' || b FOR b IN range(1, 27)]
), checked AS (
    SELECT *, CASE column_name WHEN 'country' THEN '[1-9][0-9]*' WHEN 'year' THEN '[0-9]{4}' WHEN 'sex' THEN '1|2|9'
        WHEN 'list' THEN '[0-9A-Z]{3}' WHEN 'cause' THEN '[0-9A-Z]{3,4}' ELSE ' *[0-9]{1,10} *' END AS form
    FROM (SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM layouts)
), cells AS (
    SELECT table_name, unnest(fields) AS value, generate_subscripts(fields, 1) AS place
    FROM (
        SELECT 'deaths_icd' || icd_code AS table_name, [country, year, sex, list, cause] || texts AS fields
        FROM death_rows
        UNION ALL SELECT 'population', [country, year, sex] || texts FROM population_rows
    )
), tallies AS (
    SELECT *, regexp_full_match(value, form) AS is_valid
    FROM checked LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, place)
)
SELECT table_name, column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (is_valid), 0)::BIGINT AS valid_count,
    coalesce(sum(n) FILTER (NOT is_valid), 0)::BIGINT AS malformed_count, min(value) FILTER (NOT is_valid) AS example
FROM tallies GROUP BY ALL
