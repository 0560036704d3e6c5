-- The accepted contacts of the export, typed and defaulted.
-- uses: accepted_records
SELECT record_id, j ->> 'engagement_id' AS engagement_id, j ->> 'constituent_id' AS constituent_id,
       j ->> 'engagement_type' AS engagement_type, (j ->> 'engagement_date')::DATE AS engagement_date,
       (j ->> 'fiscal_year')::INT AS fiscal_year, j ->> 'staff_name' AS staff_name,
       j ->> 'notes' AS notes,
       if(json_exists(j, 'created_at'), (j ->> 'created_at')::TIMESTAMP, received_at) AS created_at
FROM accepted_records
WHERE target_table = 'engagement'
