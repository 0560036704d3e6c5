-- Each donor's hard-credit gifts, rolled up.
SELECT constituent_id,
       count(DISTINCT gift_id) AS total_gift_count,
       count(DISTINCT fiscal_year) AS giving_years,
       sum(gift_amount)::DECIMAL(25, 2) AS lifetime_giving,
       max(gift_amount) AS largest_gift,
       round(((sum(gift_amount) * 10000000)::HUGEINT // nullif(count(gift_amount), 0))::DECIMAL(30, 0)
             * 0.0000001, 6)::DECIMAL(19, 6) AS avg_gift,
       min(fiscal_year) AS first_giving_fy,
       max(fiscal_year) AS most_recent_fy,
       list_contains(list(gift_level), 'Major')::INT AS has_major_gift,
       list_contains(list(gift_level), 'Leadership')::INT AS has_leadership_gift,
       list_contains(list(gift_level), 'Annual')::INT AS has_annual_gift,
       list_has_any(list(fiscal_year), [2015, 2016])::INT AS recent_giver_flag,
       len(list_intersect(generate_series(2010, 2016), list(fiscal_year))) AS campaign_giving_years,
       (campaign_giving_years >= 3)::INT + (campaign_giving_years >= 5)::INT AS consistency_score
FROM gift
WHERE is_hard_credit
GROUP BY constituent_id
