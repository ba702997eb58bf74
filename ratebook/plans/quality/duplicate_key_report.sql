SELECT icd_code, country, admin1, subdiv, year, list, cause, sex, count(*) AS row_count,
    count(DISTINCT [frmat, im_frmat] || texts) AS versions, min(counts[1]) AS min_total, max(counts[1]) AS max_total
FROM death_rows GROUP BY ALL HAVING count(*) > 1
