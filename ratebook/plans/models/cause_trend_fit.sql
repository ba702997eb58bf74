SELECT country, sex, cause, count(*)::INT AS years_used, max(year) AS last_year,
    exp(regr_slope(y, year)) AS yearly_factor,
    exp(regr_intercept(y, year) + regr_slope(y, year) * max(year)) AS fitted_last_rate
FROM (SELECT *, ln(100000 * deaths / residents) AS y FROM national_totals WHERE deaths > 0)
GROUP BY ALL HAVING count(*) >= 5
