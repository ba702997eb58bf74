WITH infants AS (
    SELECT country, calendar_year, sex, cause,
        [max(counts[27]), max(counts[28]), max(counts[29]), max(counts[30])] AS ages
    FROM death_rows WHERE icd_code = 10 AND admin1 IS NULL AND subdiv IS NULL AND cause IS NOT NULL GROUP BY ALL
), born AS (
    SELECT country, calendar_year, sex, max(counts[27]) AS births
    FROM population_rows WHERE admin1 IS NULL AND subdiv IS NULL AND sex IN ('1', '2') GROUP BY ALL
)
SELECT country, calendar_year AS year, sex, cause, births, list_sum(ages)::BIGINT AS infant_deaths,
    CASE WHEN ages[1] IS NOT NULL AND ages[4] IS NOT NULL THEN list_sum(ages[1:3])::BIGINT END AS newborn_deaths,
    1000 * infant_deaths / births AS infant_rate, 1000 * newborn_deaths / births AS newborn_rate
FROM infants JOIN born USING (country, calendar_year, sex) WHERE births > 0 AND infant_deaths IS NOT NULL
