SELECT country, (SELECT min(name) FROM country_codes AS c WHERE c.country = t.country) AS country_name,
    year, sex, icd_code, cause,
    (SELECT title FROM cause_codes AS c WHERE c.icd_code = t.icd_code AND c.code = t.cause) AS title,
    deaths, rank() OVER (PARTITION BY country, year, sex, icd_code ORDER BY deaths DESC)::INT AS cause_rank
FROM (
    SELECT country, calendar_year AS year, sex, icd_code, cause, sum(counts[1])::BIGINT AS deaths FROM death_rows
    WHERE country IS NOT NULL AND sex IS NOT NULL AND calendar_year IS NOT NULL AND cause <> 'AAA' AND counts[1] > 0
    GROUP BY ALL
) AS t
QUALIFY cause_rank <= 5
