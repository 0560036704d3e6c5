-- The 50 best unmanaged people of each state.
-- uses: unified_prospect_model
SELECT state,
       (row_number() OVER (PARTITION BY state ORDER BY max(combined_score) DESC, constituent_id))::INT
           AS state_rank,
       constituent_id, max(combined_score) AS combined_score, min(prospect_grade) AS prospect_grade,
       any_value(lifetime_giving) AS lifetime_giving
FROM unified_prospect_model
WHERE ifnull(assignment_status, 'Prospect') = 'Prospect'
GROUP BY state, constituent_id
QUALIFY state_rank <= 50
