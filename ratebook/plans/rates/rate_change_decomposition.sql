SELECT country, sex, cause, (sum(b.deaths) / sum(b.residents)) / (sum(a.deaths) / sum(a.residents)) AS total_factor,
    (sum(b.deaths / b.residents * a.residents) / sum(a.residents)) / (sum(a.deaths) / sum(a.residents)) AS risk_factor,
    total_factor / risk_factor AS ageing_factor
FROM complete_groups AS a JOIN complete_groups AS b USING (country, sex, cause, age_from)
WHERE a.year = 2010 AND b.year = 2015
GROUP BY country, sex, cause HAVING sum(a.deaths) > 0 AND sum(b.deaths) > 0
