WITH records AS (
    SELECT country, admin1, subdiv, year, list, cause, sex, max(counts[1]) AS total,
        least(coalesce(max(counts[26]), 0), total) AS ageless
    FROM death_rows WHERE icd_code = 10 AND cause <> 'AAA'
    GROUP BY country, admin1, subdiv, year, list, cause, sex HAVING total > 0
), judged AS (
    SELECT *, cause LIKE 'R%' AS is_vague, cause IN (SELECT code FROM cause_codes WHERE icd_code = 10) AS is_listed,
        coalesce(sex IN ('1', '2'), false) AS has_sex
    FROM records
)
SELECT country, admin1, subdiv, year, list, sum(total)::BIGINT AS deaths,
    sum(total * is_vague::INT) / deaths AS ill_defined_share,
    sum(total * (NOT is_listed)::INT) / deaths AS unlisted_cause_share,
    sum(total * (NOT has_sex)::INT) / deaths AS unknown_sex_share,
    sum(ageless) / deaths AS unknown_age_share,
    sum((total - ageless) * (is_listed AND has_sex AND NOT is_vague)::INT) / deaths AS usable_share,
    CASE WHEN usable_share >= 0.9 THEN 'high' WHEN usable_share >= 0.7 THEN 'medium' ELSE 'low' END AS grade
FROM judged GROUP BY country, admin1, subdiv, year, list
