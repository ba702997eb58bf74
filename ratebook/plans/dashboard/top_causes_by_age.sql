SELECT age_group_category,
    row_number() OVER (PARTITION BY age_group_category ORDER BY deaths DESC, cause_code)::INT AS cause_rank,
    cause_code, deaths, deaths / nullif(sum(deaths) OVER (PARTITION BY age_group_category), 0) AS share
FROM (
    SELECT warehouse_category AS age_group_category, cause_code, coalesce(sum(deaths), 0) AS deaths
    FROM selected_set WHERE name = 'Australia' AND cause <> 'AAA' GROUP BY ALL
)
QUALIFY cause_rank <= 10
