SELECT country, sex, cause, own.year, count(*)::INT AS baseline_years, own.deaths AS observed,
    own.residents * sum(earlier.deaths) / sum(earlier.residents) AS expected,
    observed / nullif(expected, 0) AS excess_ratio
FROM national_totals AS own JOIN national_totals AS earlier USING (country, sex, cause)
WHERE own.year - earlier.year BETWEEN 1 AND 5
GROUP BY country, sex, cause, own.year, own.deaths, own.residents HAVING count(*) >= 3
