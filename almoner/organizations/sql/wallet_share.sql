-- What each eligible giver gives here and elsewhere.
-- uses: eligible_constituents
WITH outside AS (
    SELECT *, coalesce(high_gift_amount, low_gift_amount, 0) AS worth FROM external_giving
)
SELECT constituent_id, ifnull(sum(gift_amount), 0)::DECIMAL(25, 2) AS lifetime_giving,
       ifnull(sum(worth), 0)::DECIMAL(25, 2) AS ext_giving,
       ifnull(sum(worth) FILTER (org_category = 'Higher Ed'), 0)::DECIMAL(25, 2) AS higher_ed_giving,
       if(lifetime_giving + ext_giving > 0, lifetime_giving::DOUBLE / (lifetime_giving + ext_giving),
          NULL) AS wallet_share,
       any_value(favourite) AS top_organization
FROM (SELECT constituent_id, gift_amount FROM gift WHERE is_hard_credit
      UNION ALL BY NAME SELECT * FROM outside)
SEMI JOIN eligible_constituents USING (constituent_id)
LEFT JOIN (SELECT constituent_id, organization_name AS favourite
           FROM outside WHERE organization_name IS NOT NULL
           GROUP BY constituent_id, organization_name
           QUALIFY row_number()
               OVER (PARTITION BY constituent_id ORDER BY sum(worth) DESC, organization_name) = 1
          ) USING (constituent_id)
GROUP BY constituent_id
