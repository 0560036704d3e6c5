-- Coded values that are not on their column's list.
WITH lists (column_name, listed) AS (
    VALUES ('degree_type', ['UG', 'GRAD', 'CERT']),
           ('constituent_type', ['Alumni UG', 'Alumni Grad', 'Friend', 'Parent', 'Past Parent']),
           ('gift_level', ['Annual', 'Leadership', 'Major']),
           ('gift_type', ['Outright', 'Pledge', 'Bequest']),
           ('engagement_type', ['Personal Visit', 'Event', 'Volunteer', 'Board', 'Declined Opp']),
           ('org_category', ['Higher Ed', 'Non-Profit', 'Religious', 'Other']),
           ('status', ['Active', 'Inactive', 'Prospect']),
           ('stage', ['Identification', 'Cultivation', 'Solicitation', 'Stewardship']),
           ('prospect_grade', ['A', 'B', 'C', 'D'])
), cells AS (
    UNPIVOT (SELECT 'constituent' AS table_name, * FROM constituent
             UNION ALL BY NAME SELECT 'gift' AS table_name, * FROM gift
             UNION ALL BY NAME SELECT 'engagement' AS table_name, * FROM engagement
             UNION ALL BY NAME SELECT 'external_giving' AS table_name, * FROM external_giving
             UNION ALL BY NAME SELECT 'prospect_assignment' AS table_name, * FROM prospect_assignment)
    ON degree_type, constituent_type, gift_level, gift_type, engagement_type, org_category, status,
       stage, prospect_grade
    INTO NAME column_name VALUE found_value
)
SELECT table_name, column_name, found_value, count(*) AS row_count,
       count(DISTINCT constituent_id) AS constituents,
       any_value([code FOR code IN listed IF lower(code) = lower(trim(found_value, ' '))][1])
           AS suggested_value
FROM cells JOIN lists USING (column_name)
WHERE NOT list_contains(listed, found_value)
GROUP BY table_name, column_name, found_value
