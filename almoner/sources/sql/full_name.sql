-- Each record's names.
-- uses: source_constituent
SELECT constituent_id, first_name, last_name, full_name FROM source_constituent
