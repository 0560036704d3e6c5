-- Dated versions of each person's tracked attributes.
WITH events AS (
    SELECT *, if(change_type = 'delete', 'none',
                 json_array(constituent_type, is_deceased, is_disqualified,
                            research_rating_amt::VARCHAR, affiliation_flag)::VARCHAR) AS tracked
    FROM ((SELECT DISTINCT ON (constituent_id) *
           FROM constituent
           ORDER BY updated_at DESC NULLS LAST, constituent_type DESC NULLS LAST,
               is_deceased DESC NULLS LAST, is_disqualified DESC NULLS LAST,
               research_rating_amt DESC NULLS LAST, affiliation_flag DESC NULLS LAST)
          UNION ALL BY NAME
          SELECT DISTINCT * FROM constituent_change)
), turns AS (
    SELECT *
    FROM events
    QUALIFY tracked <> lag(tracked, 1, 'none')
        OVER (PARTITION BY constituent_id ORDER BY change_id NULLS FIRST)
)
SELECT constituent_id, (count(*) FILTER (tracked <> 'none') OVER in_order)::INT AS version_no,
       constituent_type, is_deceased, is_disqualified, research_rating_amt, affiliation_flag,
       updated_at AS valid_from, lead(updated_at) OVER in_order AS valid_to,
       lead(tracked) OVER in_order IS NULL AS is_current
FROM turns
WINDOW in_order AS (PARTITION BY constituent_id ORDER BY change_id NULLS FIRST)
QUALIFY tracked <> 'none'
