SELECT country, year, cause, m.deaths AS male_deaths, f.deaths AS female_deaths,
    (m.deaths / m.residents) / (nullif(f.deaths, 0) / f.residents) AS rate_ratio,
    rate_ratio * exp(-1.96 * sqrt(1 / nullif(m.deaths, 0) + 1 / nullif(f.deaths, 0))) AS ratio_low,
    rate_ratio * exp(1.96 * sqrt(1 / nullif(m.deaths, 0) + 1 / nullif(f.deaths, 0))) AS ratio_high
FROM national_totals AS m JOIN national_totals AS f USING (country, year, cause) WHERE m.sex = '1' AND f.sex = '2'
