WITH marked AS (
    SELECT *, epoch_us(revised_at) - lag(epoch_us(revised_at)) OVER timeline > 30 * 60000000 AS follows_pause
    FROM updates WHERE country IS NOT NULL
    WINDOW timeline AS (PARTITION BY country ORDER BY revised_at, update_id)
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY country ORDER BY revised_at, update_id) AS session_no
    FROM marked
)
SELECT country, min(revised_at) AS first_revised_at, max(revised_at) AS last_revised_at, count(*) AS updates,
    count(DISTINCT year)::INT AS years_touched
FROM numbered GROUP BY country, session_no
