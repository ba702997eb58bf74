SELECT update_id, country, admin1, subdiv, year, list, cause, sex,
    count(*) FILTER (change_type = 'upsert') OVER history::INT AS version_no, revised_at AS valid_from,
    lead(revised_at) OVER history AS valid_to, lead(change_type) OVER history AS ended_by, total AS total_deaths
FROM updates WHERE change_type IN ('upsert', 'delete')
WINDOW history AS (PARTITION BY country, admin1, subdiv, year, list, cause, sex ORDER BY revised_at, update_id)
QUALIFY change_type = 'upsert'
