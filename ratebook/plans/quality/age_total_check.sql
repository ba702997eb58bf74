SELECT icd_code, country, admin1, subdiv, year, list, cause, sex, check_name, stated, summed,
    stated - summed AS difference
FROM (
    SELECT *, 'all_ages' AS check_name, counts[1] AS stated, list_sum(counts[2:26])::BIGINT AS summed FROM death_rows
    UNION ALL SELECT *, 'infant', counts[2], list_sum(counts[27:30])::BIGINT FROM death_rows
)
WHERE stated <> summed
