-- Donors, gifts and amounts per campaign year.
-- uses: campaign_gifts
SELECT fiscal_year,
       count(DISTINCT constituent_id) AS unique_donors,
       count(DISTINCT gift_id) AS total_gifts,
       sum(gift_amount)::DECIMAL(25, 2) AS total_giving,
       round(((sum(gift_amount) * 1000)::HUGEINT // nullif(count(gift_amount), 0))::DECIMAL(30, 0)
             * 0.001, 2)::DECIMAL(15, 2) AS avg_gift,
       max(gift_amount) AS largest_gift,
       sum(if(gift_level = 'Major', gift_amount, 0))::DECIMAL(25, 2) AS major_gift_total,
       sum(if(gift_level = 'Leadership', gift_amount, 0))::DECIMAL(25, 2) AS leadership_gift_total
FROM campaign_gifts
GROUP BY ALL
ORDER BY ALL
