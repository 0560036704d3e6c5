-- The accepted assignments of the export, typed and defaulted.
-- uses: accepted_records
SELECT record_id, j ->> 'assignment_id' AS assignment_id, j ->> 'constituent_id' AS constituent_id,
       j ->> 'assigned_to' AS assigned_to, (j ->> 'assignment_date')::DATE AS assignment_date,
       j ->> 'status' AS status, j ->> 'stage' AS stage, j ->> 'prospect_grade' AS prospect_grade,
       if(json_exists(j, 'created_at'), (j ->> 'created_at')::TIMESTAMP, received_at) AS created_at
FROM accepted_records
WHERE target_table = 'prospect_assignment'
