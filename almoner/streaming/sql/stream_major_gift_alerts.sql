-- One alert per distinct major gift and active officer.
SELECT *, assigned_to IS NULL AS needs_officer
FROM (SELECT DISTINCT gift_id, constituent_id, gift_date, gift_amount
      FROM gift WHERE is_hard_credit AND gift_level = 'Major')
LEFT JOIN (SELECT DISTINCT constituent_id, assigned_to
           FROM prospect_assignment WHERE status = 'Active' AND assigned_to IS NOT NULL
          ) USING (constituent_id)
