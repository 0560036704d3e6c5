-- Eligible donors who last gave before fiscal 2018.
-- uses: donor_years, eligible_constituents
SELECT constituent_id, if(max(fiscal_year) = 2017, 'last_year', 'earlier') AS segment,
       max(fiscal_year) AS last_giving_fy, count(*) AS giving_years,
       arg_max(giving, fiscal_year) AS last_fy_giving, any_value(fund_code) AS usual_fund
FROM donor_years
SEMI JOIN eligible_constituents USING (constituent_id)
LEFT JOIN (SELECT constituent_id, fund_code
           FROM gift WHERE is_hard_credit AND fiscal_year IS NOT NULL AND fund_code IS NOT NULL
           GROUP BY constituent_id, fund_code
           QUALIFY row_number() OVER (PARTITION BY constituent_id ORDER BY count(*) DESC, fund_code) = 1
          ) USING (constituent_id)
GROUP BY constituent_id
HAVING last_giving_fy < 2018
