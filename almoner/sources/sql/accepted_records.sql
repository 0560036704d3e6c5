-- The export records that break no rule.
-- uses: export_breaches
SELECT * EXCLUDE (payload), try_cast(payload AS JSON) AS j
FROM crm_export ANTI JOIN export_breaches USING (record_id)
