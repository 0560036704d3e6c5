-- What came before each donor's first major gift.
WITH majors AS (
    SELECT constituent_id, min(gift_date) AS first_major_date
    FROM gift WHERE is_hard_credit AND gift_level = 'Major' AND gift_date IS NOT NULL
    GROUP BY ALL
)
SELECT gifts.*, ifnull(prior_visits, 0) AS prior_visits, first_visit_date
FROM (SELECT constituent_id, min(gift_date) AS first_gift_date, first_major_date,
             (first_major_date - first_gift_date)::INT AS days_to_major,
             count(DISTINCT gift_id) FILTER (gift_date < first_major_date) AS prior_gifts,
             ifnull(sum(gift_amount) FILTER (gift_date < first_major_date), 0)::DECIMAL(25, 2)
                 AS prior_giving,
             count(*) FILTER (gift_date < first_major_date AND gift_level = 'Leadership') > 0
                 AS had_leadership_gift
      FROM gift JOIN majors USING (constituent_id) WHERE is_hard_credit
      GROUP BY constituent_id, first_major_date) AS gifts
LEFT JOIN (SELECT constituent_id, count(DISTINCT engagement_id) AS prior_visits,
                  min(engagement_date) AS first_visit_date
           FROM engagement JOIN majors USING (constituent_id)
           WHERE engagement_type = 'Personal Visit' AND engagement_date < first_major_date
           GROUP BY ALL) USING (constituent_id)
