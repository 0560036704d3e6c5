-- Campaign giving by fund, year and gift type, with subtotals.
-- uses: campaign_gifts
SELECT CASE grouping(fund_code, fiscal_year, gift_type)
           WHEN 0 THEN 'detail' WHEN 1 THEN 'fund_year' WHEN 3 THEN 'fund' WHEN 5 THEN 'year'
           ELSE 'total' END AS rollup_level,
       fund_code, fiscal_year, gift_type, count(DISTINCT constituent_id) AS donors,
       count(DISTINCT gift_id) AS gifts, ifnull(sum(gift_amount), 0)::DECIMAL(25, 2) AS giving
FROM campaign_gifts
GROUP BY GROUPING SETS (ROLLUP (fund_code, fiscal_year, gift_type), (fiscal_year))
HAVING count(*) > 0
