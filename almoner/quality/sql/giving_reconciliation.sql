-- Gift rows by the reason for which a report leaves them out.
-- uses: prospect_assignments
SELECT CASE WHEN is_hard_credit IS NOT TRUE THEN 'not_hard_credit'
            WHEN constituent_id NOT IN (SELECT constituent_id FROM constituent) THEN 'unknown_donor'
            ELSE if(model_rows IS NULL, 'ineligible', 'in_model') END AS bucket,
       (fiscal_year BETWEEN 2008 AND 2017) IS TRUE AS in_campaign,
       count(*) AS gift_rows, ifnull(sum(gift_amount), 0)::DECIMAL(25, 2) AS amount,
       ifnull(sum(gift_amount * model_rows) FILTER (is_hard_credit), 0)::DECIMAL(25, 2) AS model_amount
FROM gift
LEFT JOIN (SELECT constituent_id, count(*) AS model_rows FROM prospect_assignments GROUP BY ALL)
    USING (constituent_id)
GROUP BY bucket, in_campaign
