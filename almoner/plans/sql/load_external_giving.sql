-- The accepted outside gifts of the export, typed and defaulted.
-- uses: accepted_records
SELECT record_id, j ->> 'ext_gift_id' AS ext_gift_id, j ->> 'constituent_id' AS constituent_id,
       j ->> 'organization_name' AS organization_name, j ->> 'org_category' AS org_category,
       (j ->> 'low_gift_amount')::DECIMAL(15, 2) AS low_gift_amount,
       (j ->> 'high_gift_amount')::DECIMAL(15, 2) AS high_gift_amount,
       (j ->> 'gift_year')::INT AS gift_year,
       NOT json_exists(j, 'is_nonprofit') OR (j ->> 'is_nonprofit')::BOOLEAN AS is_nonprofit,
       if(json_exists(j, 'created_at'), (j ->> 'created_at')::TIMESTAMP, received_at) AS created_at
FROM accepted_records
WHERE target_table = 'external_giving'
