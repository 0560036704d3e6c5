-- The accepted gifts of the export, typed and defaulted.
-- uses: accepted_records
SELECT record_id, j ->> 'gift_id' AS gift_id, j ->> 'constituent_id' AS constituent_id,
       (j ->> 'gift_date')::DATE AS gift_date, (j ->> 'fiscal_year')::INT AS fiscal_year,
       (j ->> 'gift_amount')::DECIMAL(15, 2) AS gift_amount, j ->> 'gift_level' AS gift_level,
       j ->> 'fund_code' AS fund_code, j ->> 'fund_name' AS fund_name, j ->> 'gift_type' AS gift_type,
       NOT json_exists(j, 'is_hard_credit') OR (j ->> 'is_hard_credit')::BOOLEAN AS is_hard_credit,
       if(json_exists(j, 'created_at'), (j ->> 'created_at')::TIMESTAMP, received_at) AS created_at
FROM accepted_records
WHERE target_table = 'gift'
