-- Each hard-credit gift with the donor's latest visit in the 365 days up to it.
SELECT gift_id, constituent_id, gift_date, gift_amount,
       if(waited <= 365, engagement_id, NULL) AS visit_id,
       if(waited <= 365, engagement_date, NULL) AS visit_date,
       if(waited <= 365, staff_name, NULL) AS staff_name,
       if(waited <= 365, waited, NULL) AS days_since_visit
FROM (SELECT gift.*, engagement_id, engagement_date, staff_name,
             (gift_date - engagement_date)::INT AS waited
      FROM gift
      ASOF LEFT JOIN (SELECT DISTINCT ON (constituent_id, engagement_date) *
                      FROM engagement WHERE engagement_type = 'Personal Visit'
                      ORDER BY engagement_id DESC, staff_name DESC NULLS LAST) AS visit
          ON visit.constituent_id = gift.constituent_id AND gift_date >= engagement_date)
WHERE is_hard_credit
