-- Each id with the least id that it reaches through matching records.
WITH RECURSIVE records AS (
    SELECT constituent_id, class_year,
           nullif(lower(trim(COLUMNS(['first_name', 'last_name', 'primary_email', 'city']), ' ')), '')
    FROM constituent
), links AS (
    SELECT a.constituent_id AS id, b.constituent_id AS other
    FROM records AS a JOIN records AS b USING (primary_email, first_name)
    UNION
    SELECT a.constituent_id, b.constituent_id
    FROM records AS a JOIN records AS b USING (first_name, last_name, class_year, city)
), reached AS (
    SELECT constituent_id, constituent_id AS id FROM constituent
    UNION
    SELECT constituent_id, other FROM reached JOIN links USING (id)
)
SELECT constituent_id, min(id) AS master_id, count(*) AS id_count FROM reached GROUP BY ALL
