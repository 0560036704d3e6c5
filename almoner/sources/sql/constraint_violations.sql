-- The export's breaches by table, column and rule.
-- uses: export_breaches
SELECT target_table, column_name, rule, count(*) AS violations, min(record_id) AS first_record_id
FROM export_breaches
GROUP BY ALL
