-- Views that the other .sql files build on. This text is put in front of each of them.
WITH deaths AS (
    SELECT 10 AS icd_code, * FROM deaths_icd10
    UNION ALL SELECT 9, * FROM deaths_icd9
    UNION ALL SELECT 8, * FROM deaths_icd8
    UNION ALL SELECT 7, * FROM deaths_icd7
),
-- The cells of a row as lists: positions 1-26 are the age bands, and 27-30 the infant bands.
death_rows AS (
    SELECT icd_code, country, admin1, subdiv, year, list, cause, sex, frmat, im_frmat,
        list_value(*COLUMNS('^(im_)?deaths[0-9]+$')) AS texts,
        [CASE WHEN regexp_full_match(trim(t, ' '), '[0-9]{1,10}') THEN TRY_CAST(t AS BIGINT) END
            FOR t IN texts] AS counts,
        [CASE WHEN regexp_full_match(trim(t, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(t AS DOUBLE) END FOR t IN texts] AS numbers,
        CASE WHEN regexp_full_match(year, '[0-9]{4}') THEN TRY_CAST(year AS INT) END AS calendar_year,
        CASE WHEN length(cause) = 4 THEN left(cause, 3) || '.' || right(cause, 1) ELSE cause END AS cause_code
    FROM deaths
),
-- Position 27 is live births.
population_rows AS (
    SELECT country, admin1, subdiv, year, sex,
        list_value(*COLUMNS('^(pop[0-9]+|lb)$')) AS texts,
        [CASE WHEN regexp_full_match(trim(t, ' '), '[0-9]{1,10}') THEN TRY_CAST(t AS BIGINT) END
            FOR t IN texts] AS counts,
        [CASE WHEN regexp_full_match(trim(t, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(t AS DOUBLE) END FOR t IN list_append(texts, year)] AS numbers,
        CASE WHEN regexp_full_match(year, '[0-9]{4}') THEN TRY_CAST(year AS INT) END AS calendar_year,
        TRY_CAST(trunc(numbers[-1]) AS INT) AS warehouse_year
    FROM population
),
bands AS (
    SELECT band::INT AS band,
        CASE WHEN band BETWEEN 2 AND 7 THEN 'kid-before-10' WHEN band BETWEEN 8 AND 9 THEN 'teenager-10-19'
             WHEN band BETWEEN 10 AND 11 THEN 'young-adult-20-29' WHEN band BETWEEN 12 AND 16 THEN 'adult-30-54'
             WHEN band BETWEEN 17 AND 21 THEN 'elder-55-79' WHEN band BETWEEN 22 AND 25 THEN 'old-80+' END AS category,
        CASE WHEN band BETWEEN 3 AND 21 THEN category ELSE 'old-80+' END AS warehouse_category,
        CASE WHEN band = 2 THEN 0 WHEN band BETWEEN 3 AND 6 THEN 1
             WHEN band BETWEEN 7 AND 25 THEN least(5 * band - 30, 85) END::INT AS age_from
    FROM range(1, 27) AS numbered(band)
),
death_cells AS (
    SELECT * EXCLUDE (texts, counts, numbers), texts[band] AS text, counts[band] AS deaths, numbers[band] AS number
    FROM (SELECT *, unnest(range(1, 27))::INT AS band FROM death_rows) JOIN bands USING (band)
),
population_cells AS (
    SELECT * EXCLUDE (texts, counts, numbers), texts[band] AS text, counts[band] AS residents, numbers[band] AS number
    FROM (SELECT *, unnest(range(1, 27))::INT AS band FROM population_rows) JOIN bands USING (band)
),
cleaned_set AS (
    SELECT country, year, sex, band, d.list, d.cause, d.cause_code, d.icd_code, d.warehouse_category, p.warehouse_year,
        d.text AS death_text, p.text AS population_text, d.number AS deaths, p.number AS residents, c.name
    FROM death_cells AS d JOIN population_cells AS p USING (country, year, sex, band)
    JOIN country_codes AS c USING (country)
),
selected_set AS (
    SELECT * FROM cleaned_set WHERE country = '5020' AND year IN ('2010', '2011', '2012', '2013', '2014', '2015')
),
warehouse AS (
    SELECT warehouse_year AS year, sex, warehouse_category AS age_group_category, cause_code,
        (sum(deaths) / nullif(sum(residents), 0) * 100)::FLOAT AS death_percentage
    FROM selected_set WHERE name = 'Australia' AND cause <> 'AAA' GROUP BY ALL
),
national_residents AS (
    SELECT country, calendar_year AS year, sex, band, age_from, max(residents) AS residents FROM population_cells
    WHERE admin1 IS NULL AND subdiv IS NULL AND country IS NOT NULL AND calendar_year IS NOT NULL AND sex IN ('1', '2')
    GROUP BY ALL
),
national_cells AS (
    SELECT icd_code, country, calendar_year AS year, sex, cause, band, deaths FROM death_cells
    WHERE admin1 IS NULL AND subdiv IS NULL AND country IS NOT NULL AND calendar_year IS NOT NULL AND sex IN ('1', '2')
),
-- Revision 10 by cause and band, beside the population.
national_causes AS (
    SELECT * FROM (
        SELECT country, year, sex, cause, band, max(deaths) AS deaths
        FROM national_cells WHERE icd_code = 10 AND cause IS NOT NULL GROUP BY ALL
    ) JOIN national_residents USING (country, year, sex, band)
),
-- All causes together, from any revision.
national_all_causes AS (
    SELECT * FROM (
        SELECT country, year, sex, band, max(deaths) AS deaths FROM national_cells WHERE cause = 'AAA' GROUP BY ALL
    ) JOIN national_residents USING (country, year, sex, band)
),
national_totals AS (
    SELECT country, year, sex, cause, deaths, residents FROM national_causes
    WHERE band = 1 AND deaths IS NOT NULL AND residents > 0
),
complete_groups AS (
    SELECT * FROM (
        SELECT country, year, sex, cause, age_from, sum(deaths) AS deaths, sum(residents) AS residents
        FROM national_causes WHERE age_from IS NOT NULL GROUP BY ALL
    ) WHERE deaths IS NOT NULL AND residents > 0
    QUALIFY count(*) OVER (PARTITION BY country, year, sex, cause) = 19
),
place_totals AS (
    SELECT country, year, sex, cause, admin1, max(counts[1]) AS deaths FROM death_rows
    WHERE icd_code = 10 AND subdiv IS NULL AND counts[1] IS NOT NULL
        AND country IS NOT NULL AND year IS NOT NULL AND sex IS NOT NULL AND cause IS NOT NULL
    GROUP BY ALL
),
updates AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(trim(deaths1, ' '), '[0-9]{1,10}') THEN TRY_CAST(deaths1 AS BIGINT) END AS total
    FROM death_updates
),
winning_updates AS (
    SELECT * FROM updates WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY country, admin1, subdiv, year, list, cause, sex ORDER BY revised_at DESC, update_id DESC
    ) = 1
),
merged_deaths AS (
    SELECT d.*, NULL::BIGINT AS update_id FROM deaths_icd10 AS d ANTI JOIN winning_updates AS u
        ON [d.country, d.admin1, d.subdiv, d.year, d.list, d.cause, d.sex]
        IS NOT DISTINCT FROM [u.country, u.admin1, u.subdiv, u.year, u.list, u.cause, u.sex]
    UNION ALL BY NAME
    SELECT * EXCLUDE (revised_at, received_at, change_type, total) FROM winning_updates WHERE change_type = 'upsert'
)
