-- The records of people who may be approached.
-- uses: source_constituent
SELECT * FROM source_constituent WHERE NOT (is_deceased OR is_disqualified)
