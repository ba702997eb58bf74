WITH coded AS (
    SELECT country, calendar_year AS year, sex, list, cause, band, max(deaths) AS deaths,
        CASE WHEN regexp_full_match(cause, 'C([0-8][0-9]|9[0-7])[0-9]?') THEN 'cancer'
             WHEN regexp_full_match(cause, 'E1[0-4][0-9]?') THEN 'diabetes'
             WHEN regexp_full_match(cause, 'I[0-9]{2,3}') THEN 'circulatory'
             WHEN regexp_full_match(cause, 'J([3-8][0-9]|9[0-8])[0-9]?') THEN 'respiratory' END AS disease
    FROM death_cells WHERE icd_code = 10 AND admin1 IS NULL AND subdiv IS NULL AND band BETWEEN 12 AND 19 GROUP BY ALL
), fullest_list AS (
    SELECT country, year, sex, disease, band, sum(deaths) AS died FROM coded WHERE disease IS NOT NULL
    GROUP BY country, year, sex, disease, band, list
    QUALIFY row_number() OVER (PARTITION BY country, year, sex, disease, band ORDER BY died DESC NULLS LAST) = 1
), risks AS (
    SELECT country, year, sex, disease, CASE WHEN count(died) = 8 THEN sum(died) END::BIGINT AS deaths,
        CASE WHEN count(died) FILTER (residents > 0) = 8 THEN 1 - product(exp(-5 * died / residents)) END AS risk
    FROM fullest_list JOIN national_residents USING (country, year, sex, band) GROUP BY ALL
)
SELECT *, CASE WHEN bool_and(risk IS NOT NULL) OVER report THEN 1 - product(1 - risk) OVER report END AS combined_risk
FROM risks WINDOW report AS (PARTITION BY country, year, sex)
