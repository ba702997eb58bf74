WITH totals AS (
    SELECT age_group_category, sex, year, count(*) AS causes, sum(death_percentage::DOUBLE) AS total_percentage
    FROM warehouse GROUP BY ALL
)
SELECT t.*, t.total_percentage / nullif(previous.total_percentage, 0) AS ratio_to_previous,
    t.total_percentage / nullif(first_value(t.total_percentage) OVER series, 0) AS ratio_to_first
FROM totals AS t LEFT JOIN totals AS previous
    ON previous.age_group_category = t.age_group_category AND previous.sex = t.sex AND previous.year = t.year - 1
WINDOW series AS (PARTITION BY t.age_group_category, t.sex ORDER BY t.year)
