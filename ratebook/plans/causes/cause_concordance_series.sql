WITH RECURSIVE nodes AS (
    SELECT {'icd_code': icd_code, 'code': code} AS node, next_codes FROM cause_codes
), links AS (
    SELECT node AS one, {'icd_code': node.icd_code + 1, 'code': successor} AS other
    FROM (SELECT node, unnest(next_codes) AS successor FROM nodes) AS n
    WHERE EXISTS (FROM cause_codes AS c WHERE c.icd_code = n.node.icd_code + 1 AND c.code = n.successor)
), reached AS (
    SELECT node, node AS member FROM nodes
    UNION
    SELECT node, other FROM reached JOIN (FROM links UNION SELECT other, one FROM links) ON member = one
), grouped AS (
    SELECT node, min(member) AS least_member, count(*)::INT AS group_size FROM reached GROUP BY node
)
SELECT least_member.icd_code AS group_icd_code, least_member.code AS group_code, group_size,
    country, calendar_year AS year, icd_code, sum(counts[1])::BIGINT AS deaths
FROM death_rows JOIN grouped
    ON node.icd_code = icd_code AND node.code = CASE WHEN icd_code = 10 THEN left(cause, 3) ELSE cause END
WHERE country IS NOT NULL AND calendar_year IS NOT NULL AND counts[1] IS NOT NULL GROUP BY ALL
