-- Campaign giving by the officer to whom the donor was last assigned at the time.
-- uses: campaign_gifts
SELECT assignment_id IS NOT NULL AS was_assigned, assigned_to, fiscal_year,
       count(DISTINCT given.constituent_id) AS donors, count(DISTINCT gift_id) AS gifts,
       ifnull(sum(gift_amount), 0)::DECIMAL(25, 2) AS giving,
       ifnull(sum(gift_amount) FILTER (gift_level = 'Major'), 0)::DECIMAL(25, 2) AS major_giving
FROM campaign_gifts AS given
ASOF LEFT JOIN (SELECT DISTINCT ON (constituent_id, assignment_date) *
                FROM prospect_assignment
                ORDER BY assignment_id DESC, assigned_to DESC NULLS LAST) AS held
    ON held.constituent_id = given.constituent_id AND gift_date >= assignment_date
GROUP BY ALL
