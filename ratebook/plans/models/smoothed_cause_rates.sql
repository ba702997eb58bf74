WITH centred AS (
    SELECT *, sum(deaths) OVER stratum / sum(residents) OVER stratum AS m FROM national_totals WHERE cause <> 'AAA'
    WINDOW stratum AS (PARTITION BY year, sex, cause)
), weighted AS (
    SELECT *,
        (sum(residents * (deaths / residents - m) ^ 2) OVER stratum - count(*) OVER stratum * m)
            / sum(residents) OVER stratum AS v,
        CASE WHEN v > 0 THEN v / (v + m / residents) ELSE 0 END AS w
    FROM centred WINDOW stratum AS (PARTITION BY year, sex, cause)
)
SELECT country, year, sex, cause, 100000 * deaths / residents AS raw_rate, 100000 * m AS prior_rate,
    w * raw_rate + (1 - w) * prior_rate AS smoothed_rate
FROM weighted
