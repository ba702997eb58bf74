WITH judged AS (
    SELECT d.*,
        CASE WHEN given.code IS NOT NULL
                THEN CASE WHEN sex IN ('1', '2') AND sex <> given.only_sex THEN 'wrong_sex' END
             WHEN tidied = 'AAA' OR repaired.code IS NOT NULL THEN 'misspelled' ELSE 'unknown' END AS problem
    FROM (
        SELECT *, translate(regexp_replace(cause, '[ .]', '', 'g'),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidied
        FROM death_rows WHERE cause <> 'AAA'
    ) AS d
    LEFT JOIN cause_codes AS given ON given.icd_code = d.icd_code AND given.code = d.cause
    LEFT JOIN cause_codes AS repaired ON repaired.icd_code = d.icd_code AND repaired.code = d.tidied
)
SELECT icd_code, cause, problem, CASE WHEN problem = 'misspelled' THEN tidied END AS repaired_code,
    count(*) AS row_count, coalesce(sum(counts[1]), 0)::BIGINT AS deaths
FROM judged WHERE problem IS NOT NULL GROUP BY ALL
