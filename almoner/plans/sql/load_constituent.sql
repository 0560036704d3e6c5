-- The accepted people of the export, typed and defaulted.
-- uses: accepted_records
SELECT record_id, j ->> 'constituent_id' AS constituent_id,
       j ->> 'first_name' AS first_name, j ->> 'last_name' AS last_name,
       first_name || ' ' || last_name AS full_name, (j ->> 'class_year')::INT AS class_year,
       j ->> 'degree_type' AS degree_type, j ->> 'constituent_type' AS constituent_type,
       j ->> 'primary_email' AS primary_email, j ->> 'city' AS city, j ->> 'state' AS state,
       json_exists(j, 'is_deceased') AND (j ->> 'is_deceased')::BOOLEAN AS is_deceased,
       json_exists(j, 'is_disqualified') AND (j ->> 'is_disqualified')::BOOLEAN AS is_disqualified,
       j ->> 'research_rating' AS research_rating,
       (j ->> 'research_rating_amt')::DECIMAL(15, 2) AS research_rating_amt,
       json_exists(j, 'affiliation_flag') AND (j ->> 'affiliation_flag')::BOOLEAN AS affiliation_flag,
       if(json_exists(j, 'created_at'), (j ->> 'created_at')::TIMESTAMP, received_at) AS created_at,
       if(json_exists(j, 'updated_at'), (j ->> 'updated_at')::TIMESTAMP, received_at) AS updated_at
FROM accepted_records
WHERE target_table = 'constituent'
