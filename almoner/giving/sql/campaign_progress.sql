-- The campaign day by day, with the active donors counted afresh for every day.
WITH used AS (
    SELECT * FROM gift WHERE is_hard_credit AND gift_date BETWEEN '2007-07-01' AND '2017-06-30'
), calendar AS (
    SELECT DATE '2007-07-01' + day::INT AS campaign_date FROM range(3653) AS days (day)
), active AS (
    SELECT campaign_date, count(DISTINCT constituent_id) AS active_donors
    FROM calendar
    LEFT JOIN (SELECT DISTINCT constituent_id, gift_date FROM used)
        ON gift_date BETWEEN campaign_date - 364 AND campaign_date
    GROUP BY ALL
)
SELECT campaign_date, ifnull(giving, 0)::DECIMAL(25, 2) AS day_giving,
       ifnull(sum(giving) OVER so_far, 0)::DECIMAL(25, 2) AS cumulative_giving,
       ifnull(joined, 0) AS new_donors, ifnull(sum(joined) OVER so_far, 0)::BIGINT AS cumulative_donors,
       active_donors
FROM active
LEFT JOIN (SELECT gift_date AS campaign_date, sum(gift_amount) AS giving FROM used GROUP BY ALL)
    USING (campaign_date)
LEFT JOIN (SELECT campaign_date, count(*) AS joined
           FROM (SELECT min(gift_date) AS campaign_date FROM used GROUP BY constituent_id)
           GROUP BY ALL) USING (campaign_date)
WINDOW so_far AS (ORDER BY campaign_date)
