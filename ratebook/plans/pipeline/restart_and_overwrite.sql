WITH earlier_run AS (
    SELECT warehouse_year AS year, sex, warehouse_category AS age_group_category, cause_code,
        (sum(deaths) / nullif(sum(residents), 0) * 100)::FLOAT AS death_percentage
    FROM cleaned_set
    WHERE country = '5020' AND year IN ('2004', '2005', '2006', '2007', '2008', '2009')
        AND name = 'Australia' AND cause <> 'AAA'
    GROUP BY ALL
), last_good_run AS (
    SELECT * FROM warehouse UNION ALL SELECT * FROM earlier_run WHERE NOT EXISTS (FROM selected_set)
)
SELECT 'stopped' AS moment, * FROM earlier_run
UNION ALL SELECT 'restarted', * FROM last_good_run
UNION ALL SELECT 'failed', * FROM last_good_run
