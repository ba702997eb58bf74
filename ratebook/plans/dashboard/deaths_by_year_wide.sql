SELECT country, sex, cause_code,
    sum(counts[1]) FILTER (year = '2010')::BIGINT AS deaths_2010,
    sum(counts[1]) FILTER (year = '2011')::BIGINT AS deaths_2011,
    sum(counts[1]) FILTER (year = '2012')::BIGINT AS deaths_2012,
    sum(counts[1]) FILTER (year = '2013')::BIGINT AS deaths_2013,
    sum(counts[1]) FILTER (year = '2014')::BIGINT AS deaths_2014,
    sum(counts[1]) FILTER (year = '2015')::BIGINT AS deaths_2015,
    count(DISTINCT year) FILTER (counts[1] IS NOT NULL)::INT AS years_reported
FROM death_rows WHERE icd_code = 10 AND calendar_year BETWEEN 2010 AND 2015 AND cause <> 'AAA' GROUP BY ALL
