SELECT country, year, icd_code, count(*) AS row_count, count(deaths) AS numeric_deaths,
    sum(deaths) AS death_sum, sum(residents) AS population_sum
FROM cleaned_set GROUP BY ALL
