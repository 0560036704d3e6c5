-- Each eligible record with every assignment of its id.
-- uses: eligible_constituents
SELECT constituent_id, full_name, assignment_id, assigned_to,
       status AS assignment_status, stage AS prospect_stage
FROM eligible_constituents
LEFT JOIN prospect_assignment USING (constituent_id)
