-- The gifts within 90 days after each day on which a person was visited.
SELECT visit.constituent_id, visit_date, count(gift_id) AS gift_rows,
       ifnull(sum(gift_amount), 0)::DECIMAL(25, 2) AS giving, min(gift_date) AS first_gift_date
FROM (SELECT DISTINCT constituent_id, engagement_date AS visit_date
      FROM engagement WHERE engagement_type = 'Personal Visit' AND engagement_date IS NOT NULL
     ) AS visit
LEFT JOIN (SELECT * FROM gift WHERE is_hard_credit) AS given
    ON given.constituent_id = visit.constituent_id AND gift_date BETWEEN visit_date AND visit_date + 90
GROUP BY ALL
