WITH matched AS (
    SELECT u.country, u.year, u.update_id, u.change_type = 'upsert' AS is_upsert, count(d.icd_code) > 0 AS is_stored,
        sum(d.counts[1]) FILTER (u.cause <> 'AAA') AS old_deaths, max(u.total) FILTER (u.cause <> 'AAA') AS new_deaths
    FROM winning_updates AS u LEFT JOIN (FROM death_rows WHERE icd_code = 10) AS d
        ON [d.country, d.admin1, d.subdiv, d.year, d.list, d.cause, d.sex]
        IS NOT DISTINCT FROM [u.country, u.admin1, u.subdiv, u.year, u.list, u.cause, u.sex]
    GROUP BY ALL
)
SELECT country, year,
    count(*) FILTER (is_upsert AND NOT is_stored) AS added_keys,
    count(*) FILTER (is_upsert AND is_stored) AS replaced_keys,
    count(*) FILTER (NOT is_upsert AND is_stored) AS withdrawn_keys,
    count(*) FILTER (NOT is_upsert AND NOT is_stored) AS unmatched_deletes,
    coalesce(sum(old_deaths), 0)::BIGINT AS deaths_removed,
    coalesce(sum(new_deaths) FILTER (is_upsert), 0)::BIGINT AS deaths_added,
    deaths_added - deaths_removed AS net_change
FROM matched GROUP BY country, year
