SELECT country, admin1, subdiv, year, icd_code, list, count(*) OVER unit::INT AS candidates, causes, kept_rows,
    (sum(delivered) OVER unit - kept_rows)::BIGINT AS dropped_rows
FROM (
    SELECT country, admin1, subdiv, year, icd_code, list, count(DISTINCT cause) AS causes, count(*) AS delivered,
        count(DISTINCT [cause, sex, frmat, im_frmat] || texts) AS kept_rows
    FROM death_rows WHERE country IS NOT NULL AND year IS NOT NULL AND list IS NOT NULL AND cause IS NOT NULL
    GROUP BY ALL
)
WINDOW unit AS (PARTITION BY country, admin1, subdiv, year)
QUALIFY row_number() OVER (unit ORDER BY icd_code DESC, causes DESC, list DESC) = 1
