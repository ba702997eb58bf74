WITH layouts(code, used) AS (
    VALUES ('00', range(1, 27)), ('01', range(1, 24) || [26]),
        ('02', [1, 2, 3] || range(7, 24) || [26]), ('09', [1, 26])
), reports AS (
    SELECT icd_code, country, admin1, subdiv, year, list, sex, frmat, count(*) FILTER (band = 1) AS row_count,
        coalesce(list_sort(list(DISTINCT band::BIGINT) FILTER (text IS NOT NULL)), []) AS filled
    FROM death_cells GROUP BY ALL
)
SELECT reports.* EXCLUDE (filled), fitting.code AS fitting_frmat,
    CASE WHEN declared.code IS NOT NULL THEN
        coalesce(array_to_string([b FOR b IN filled IF NOT list_contains(declared.used, b)], ','), '')
    END AS unexpected_bands,
    CASE WHEN declared.code IS NOT NULL THEN
        coalesce(array_to_string([b FOR b IN declared.used IF NOT list_contains(filled, b)], ','), '')
    END AS missing_bands
FROM reports LEFT JOIN layouts AS declared ON declared.code = frmat
LEFT JOIN layouts AS fitting ON fitting.used = filled
WHERE declared.used IS DISTINCT FROM filled
