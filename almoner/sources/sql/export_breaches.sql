-- Every rule that each export record breaks.
-- uses: declared_columns
WITH records AS MATERIALIZED (
    SELECT record_id, target_table,
           target_table IN (SELECT table_name FROM declared_columns) AS is_known,
           if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS object
    FROM crm_export
), cells AS (
    SELECT *, if(column_name = 'full_name',
                 (object ->> 'first_name') || ' ' || (object ->> 'last_name'),
                 object ->> column_name) AS written
    FROM records JOIN declared_columns ON table_name = target_table
    WHERE object IS NOT NULL
)
SELECT record_id, target_table, '*' AS column_name, if(is_known, 'unreadable', 'unknown_table') AS rule
FROM records WHERE NOT is_known OR object IS NULL
UNION ALL
SELECT record_id, target_table, column_name, 'required' FROM cells WHERE kind = 'id' AND written IS NULL
UNION ALL
SELECT record_id, target_table, column_name, 'length' FROM cells WHERE length(written) > max_length
UNION ALL
SELECT record_id, target_table, column_name, 'type'
FROM cells
WHERE written IS NOT NULL AND NOT CASE kind
    WHEN 'integer' THEN regexp_full_match(written, '-?\d+') AND try_cast(written AS INT) IS NOT NULL
    WHEN 'money' THEN regexp_full_match(written, '-?\d{1,13}(\.\d\d?0*)?')
    WHEN 'boolean' THEN written IN ('true', 'false')
    WHEN 'date' THEN length(written) = 10 AND try_strptime(written, '%Y-%m-%d') IS NOT NULL
    WHEN 'time' THEN length(written) = 19 AND try_strptime(written, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    ELSE column_name = 'full_name' OR json_type(object, column_name) NOT IN ('OBJECT', 'ARRAY')
END
