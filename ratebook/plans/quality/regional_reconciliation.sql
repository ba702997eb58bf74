SELECT country, year, sex, cause, max(deaths) FILTER (admin1 IS NULL) AS national_deaths, count(admin1) AS regions,
    sum(deaths) FILTER (admin1 IS NOT NULL)::BIGINT AS regional_deaths,
    regional_deaths / nullif(national_deaths, 0) AS coverage,
    first(admin1 ORDER BY deaths DESC, admin1) FILTER (admin1 IS NOT NULL) AS largest_region
FROM place_totals SEMI JOIN (SELECT country, year FROM place_totals WHERE admin1 IS NOT NULL) USING (country, year)
GROUP BY country, year, sex, cause
