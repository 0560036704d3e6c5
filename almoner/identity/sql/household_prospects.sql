-- Each group that shares credit, with its best eligible member and its active officers.
-- uses: shared_credit_groups, person_prospect_model
SELECT group_id, group_size, group_giving, count(DISTINCT constituent_id) AS eligible_members,
       arg_min(constituent_id, score_rank) AS lead_id, max(combined_score) AS lead_score,
       max(research_rating_amt) AS top_capacity,
       count(DISTINCT placed.assigned_to) FILTER (placed.status = 'Active') AS active_officers
FROM shared_credit_groups JOIN person_prospect_model USING (constituent_id)
LEFT JOIN prospect_assignment AS placed USING (constituent_id)
WHERE group_size > 1
GROUP BY ALL
