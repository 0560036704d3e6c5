-- Each source column's kind of value and its limit in code points. Ids are required.
SELECT table_name, unnest(names) AS column_name, kind, max_length
FROM (VALUES
    ('constituent', ['constituent_id'], 'id', 10),
    ('constituent', ['first_name', 'last_name', 'city'], 'text', 50),
    ('constituent', ['full_name', 'primary_email'], 'text', 100),
    ('constituent', ['degree_type', 'constituent_type'], 'text', 20),
    ('constituent', ['state'], 'text', 2),
    ('constituent', ['research_rating'], 'text', 30),
    ('constituent', ['class_year'], 'integer', NULL),
    ('constituent', ['research_rating_amt'], 'money', NULL),
    ('constituent', ['is_deceased', 'is_disqualified', 'affiliation_flag'], 'boolean', NULL),
    ('constituent', ['created_at', 'updated_at'], 'time', NULL),
    ('gift', ['gift_id'], 'id', 20),
    ('gift', ['constituent_id'], 'id', 10),
    ('gift', ['gift_level', 'fund_code', 'gift_type'], 'text', 20),
    ('gift', ['fund_name'], 'text', 100),
    ('gift', ['fiscal_year'], 'integer', NULL),
    ('gift', ['gift_amount'], 'money', NULL),
    ('gift', ['is_hard_credit'], 'boolean', NULL),
    ('gift', ['gift_date'], 'date', NULL),
    ('gift', ['created_at'], 'time', NULL),
    ('engagement', ['engagement_id'], 'id', 20),
    ('engagement', ['constituent_id'], 'id', 10),
    ('engagement', ['engagement_type'], 'text', 30),
    ('engagement', ['staff_name'], 'text', 100),
    ('engagement', ['notes'], 'text', 500),
    ('engagement', ['fiscal_year'], 'integer', NULL),
    ('engagement', ['engagement_date'], 'date', NULL),
    ('engagement', ['created_at'], 'time', NULL),
    ('external_giving', ['ext_gift_id'], 'id', 20),
    ('external_giving', ['constituent_id'], 'id', 10),
    ('external_giving', ['organization_name'], 'text', 200),
    ('external_giving', ['org_category'], 'text', 50),
    ('external_giving', ['gift_year'], 'integer', NULL),
    ('external_giving', ['low_gift_amount', 'high_gift_amount'], 'money', NULL),
    ('external_giving', ['is_nonprofit'], 'boolean', NULL),
    ('external_giving', ['created_at'], 'time', NULL),
    ('prospect_assignment', ['assignment_id'], 'id', 20),
    ('prospect_assignment', ['constituent_id'], 'id', 10),
    ('prospect_assignment', ['assigned_to'], 'text', 100),
    ('prospect_assignment', ['status'], 'text', 20),
    ('prospect_assignment', ['stage'], 'text', 30),
    ('prospect_assignment', ['prospect_grade'], 'text', 2),
    ('prospect_assignment', ['assignment_date'], 'date', NULL),
    ('prospect_assignment', ['created_at'], 'time', NULL)
) AS declared (table_name, names, kind, max_length)
