-- Repeated ids, copied rows and orphans per source table.
WITH everything AS (
    SELECT 'constituent' AS table_name, constituent_id AS id, constituent_id, to_json(t) AS whole
    FROM constituent AS t
    UNION ALL SELECT 'gift', gift_id, constituent_id, to_json(t) FROM gift AS t
    UNION ALL SELECT 'engagement', engagement_id, constituent_id, to_json(t) FROM engagement AS t
    UNION ALL SELECT 'external_giving', ext_gift_id, constituent_id, to_json(t)
              FROM external_giving AS t
    UNION ALL SELECT 'prospect_assignment', assignment_id, constituent_id, to_json(t)
              FROM prospect_assignment AS t
), marked AS (
    SELECT *, count(*) OVER of_id > 1 AS is_repeated, whole <> min(whole) OVER of_id AS conflicts,
           constituent_id NOT IN (SELECT constituent_id FROM constituent) AS is_orphan
    FROM everything
    WINDOW of_id AS (PARTITION BY table_name, id)
)
SELECT table_name, count(id) AS row_count, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT id) FILTER (is_repeated) AS repeated_ids,
       count(DISTINCT id) FILTER (conflicts) AS conflicting_ids,
       count(whole) - count(DISTINCT whole) AS surplus_copies,
       count(*) FILTER (is_orphan) AS orphan_rows,
       count(DISTINCT constituent_id) FILTER (is_orphan) AS orphan_constituents
FROM unnest(['constituent', 'gift', 'engagement', 'external_giving', 'prospect_assignment'])
    AS names (table_name)
LEFT JOIN marked USING (table_name)
GROUP BY ALL
