-- Actively managed, eligible people without a visit in the year to 2018-06-30.
-- uses: eligible_constituents
SELECT constituent_id, assigned_to, min(assignment_date) AS assigned_since,
       max(engagement_date) AS last_visit_date,
       (DATE '2018-06-30' - last_visit_date)::INT AS days_since_visit
FROM prospect_assignment
SEMI JOIN eligible_constituents USING (constituent_id)
LEFT JOIN (SELECT constituent_id, max(engagement_date) AS engagement_date FROM engagement
           WHERE engagement_type = 'Personal Visit' AND engagement_date <= '2018-06-30'
           GROUP BY ALL) USING (constituent_id)
WHERE status = 'Active'
GROUP BY constituent_id, assigned_to
HAVING days_since_visit <= 365 IS NOT TRUE
