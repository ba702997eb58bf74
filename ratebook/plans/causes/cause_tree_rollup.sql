WITH RECURSIVE lineage AS (
    SELECT icd_code, code AS cause, code, parent_code FROM cause_codes
    UNION
    SELECT l.icd_code, l.cause, c.code, c.parent_code
    FROM lineage AS l JOIN cause_codes AS c ON c.icd_code = l.icd_code AND c.code = l.parent_code
), depths AS (
    SELECT icd_code, cause AS code, (count(*) - 1)::INT AS depth FROM lineage GROUP BY icd_code, cause
)
SELECT country, calendar_year AS year, icd_code, code, depth, sum(counts[1])::BIGINT AS deaths,
    coalesce(sum(counts[1]) FILTER (cause = code), 0)::BIGINT AS own_deaths
FROM death_rows JOIN lineage USING (icd_code, cause) JOIN depths USING (icd_code, code)
WHERE country IS NOT NULL AND calendar_year IS NOT NULL AND counts[1] IS NOT NULL GROUP BY ALL
