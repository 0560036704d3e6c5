-- Each gift's and contact's stored fiscal year beside that of its date.
SELECT *, year(activity_date + INTERVAL 6 MONTH)::INT AS derived_fiscal_year,
       CASE WHEN activity_date IS NULL THEN 'no_date'
            WHEN stored_fiscal_year IS NULL THEN 'missing'
            ELSE if(stored_fiscal_year = derived_fiscal_year, 'agrees', 'differs') END AS finding
FROM (SELECT 'gift', gift_id, gift_date, fiscal_year FROM gift
      UNION ALL SELECT 'engagement', engagement_id, engagement_date, fiscal_year FROM engagement
     ) AS activity (source_table, row_id, activity_date, stored_fiscal_year)
