WITH rates AS (
    SELECT country, year, sex, age_from, deaths / residents AS death_rate,
        lead(age_from) OVER (one_table ORDER BY age_from) - age_from AS width
    FROM (
        SELECT country, year, sex, age_from, sum(deaths) AS deaths, sum(residents) AS residents
        FROM national_all_causes WHERE age_from IS NOT NULL GROUP BY ALL
    )
    WHERE residents > 0 AND deaths >= CASE WHEN age_from = 85 THEN 1 ELSE 0 END
    WINDOW one_table AS (PARTITION BY country, year, sex)
    QUALIFY count(*) OVER one_table = 19
), hazards AS (
    SELECT *, coalesce(sum(death_rate * width) OVER younger, 0) AS hazard,
        CASE WHEN width IS NULL THEN 1 / death_rate WHEN death_rate = 0 THEN width
             ELSE 2 / (1 + 1 / tanh(death_rate * width / 2)) / death_rate END AS years_in_group
    FROM rates
    WINDOW younger AS (
        PARTITION BY country, year, sex ORDER BY age_from ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT country, year, sex, own.age_from, own.death_rate, 100000 * exp(-own.hazard) AS survivors,
    sum(exp(own.hazard - later.hazard) * later.years_in_group) AS life_expectancy
FROM hazards AS own JOIN hazards AS later USING (country, year, sex) WHERE later.age_from >= own.age_from GROUP BY ALL
