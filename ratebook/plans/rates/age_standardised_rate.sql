WITH complete AS (
    SELECT * FROM (
        SELECT country, year, sex, age_from, sum(residents) AS residents
        FROM national_residents WHERE age_from IS NOT NULL GROUP BY ALL
    ) WHERE residents > 0
    QUALIFY count(*) OVER (PARTITION BY country, year, sex) = 19
), standard AS (
    SELECT age_from, sum(residents) / sum(sum(residents)) OVER () AS w FROM complete GROUP BY age_from
)
SELECT country, year, sex, cause, sum(g.deaths)::BIGINT AS deaths,
    100000 * sum(w * g.deaths / residents) AS standardised_rate,
    100000 * sqrt(sum(w * w * g.deaths / (residents * residents))) AS standard_error
FROM complete_groups AS g JOIN standard USING (age_from) GROUP BY ALL
