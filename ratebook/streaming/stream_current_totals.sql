SELECT country, year, count(*) FILTER (change_type = 'upsert') AS live_keys,
    count(*) FILTER (change_type = 'delete') AS deleted_keys,
    coalesce(sum(total) FILTER (change_type = 'upsert' AND cause <> 'AAA'), 0)::BIGINT AS deaths
FROM winning_updates GROUP BY ALL
