-- Each campaign year's figures at its close and now.
-- uses: campaign_gifts
SELECT fiscal_year,
       ifnull(sum(gift_amount) FILTER (delay <= 0), 0)::DECIMAL(25, 2) AS giving_at_close,
       ifnull(sum(gift_amount) FILTER (delay > 0), 0)::DECIMAL(25, 2) AS late_giving,
       ifnull(sum(gift_amount), 0)::DECIMAL(25, 2) AS giving_now,
       count(*) FILTER (delay > 0) AS late_rows,
       count(DISTINCT constituent_id) FILTER (delay <= 0) AS donors_at_close,
       count(DISTINCT constituent_id) AS donors_now,
       (max(delay) FILTER (delay > 0))::INT AS max_days_late
FROM (SELECT *, ifnull(created_at::DATE - make_date(fiscal_year, 6, 30), 0) AS delay
      FROM campaign_gifts)
GROUP BY ALL
