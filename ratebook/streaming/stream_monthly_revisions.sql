SELECT date_trunc('month', make_timestamp(epoch_us(revised_at)))::DATE AS month_start, country, count(*) AS updates,
    count(*) FILTER (change_type = 'upsert') AS upserts, count(*) FILTER (change_type = 'delete') AS deletes,
    count(*) FILTER (change_type IS NULL OR change_type NOT IN ('upsert', 'delete')) AS rejected,
    count(*) FILTER (epoch_us(received_at) - epoch_us(revised_at) > 168 * 3600000000) AS late_updates,
    max(received_at) AS last_received_at
FROM updates GROUP BY ALL
