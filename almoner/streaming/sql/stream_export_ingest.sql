-- The accepted and the rejected records per table and batch.
-- uses: export_breaches
SELECT target_table, batch_no, count(*) - count(broken) AS accepted, count(broken) AS rejected
FROM crm_export
LEFT JOIN (SELECT DISTINCT record_id, true AS broken FROM export_breaches) USING (record_id)
GROUP BY ALL
