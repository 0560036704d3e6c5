-- Donors and rated prospects per band of campaign total.
-- uses: campaign_gifts, eligible_constituents
WITH bands AS (
    SELECT band_floor, greatest(band_floor, 0.01) AS least_amount,
           ifnull(lead(band_floor) OVER (ORDER BY band_floor) - 0.01, 1e30) AS most_amount
    FROM unnest([0, 100, 1000, 10000, 25000, 50000, 100000, 250000, 500000, 1000000])
        AS floors (band_floor)
), people AS (
    SELECT ifnull(sum(gift_amount), 0) AS total, max(research_rating_amt) AS rated
    FROM (SELECT * FROM campaign_gifts UNION ALL BY NAME SELECT * FROM eligible_constituents)
    GROUP BY constituent_id
)
SELECT band_floor, count(*) FILTER (gave) AS donors,
       ifnull(sum(total) FILTER (gave), 0)::DECIMAL(25, 2) AS giving,
       count(*) FILTER (NOT gave) AS rated_prospects,
       count(*) FILTER (NOT gave AND total < least_amount) AS open_prospects
FROM (SELECT *, true AS gave FROM people JOIN bands ON total BETWEEN least_amount AND most_amount
      UNION ALL
      SELECT *, false FROM people JOIN bands ON rated BETWEEN least_amount AND most_amount)
GROUP BY band_floor
