-- Each eligible donor's fifths by recency, frequency and amount, and the segment that they give.
-- uses: eligible_constituents
SELECT *, CASE WHEN least(recency_score, frequency_score, amount_score) >= 4 THEN 'core'
               WHEN recency_score >= 4 AND gift_count = 1 THEN 'new'
               WHEN recency_score >= 3 THEN 'active'
               WHEN frequency_score >= 4 OR amount_score >= 4 THEN 'at_risk'
               ELSE 'dormant' END AS segment
FROM (SELECT *,
             (1 + 5 * (rank() OVER (ORDER BY last_gift_date NULLS FIRST) - 1) // count(*) OVER ())::INT AS recency_score,
             (1 + 5 * (rank() OVER (ORDER BY gift_count) - 1) // count(*) OVER ())::INT AS frequency_score,
             (1 + 5 * (rank() OVER (ORDER BY total_giving) - 1) // count(*) OVER ())::INT AS amount_score
      FROM (SELECT constituent_id, max(gift_date) FILTER (gift_amount > 0) AS last_gift_date,
                   count(DISTINCT gift_id) FILTER (gift_amount > 0) AS gift_count,
                   sum(gift_amount)::DECIMAL(25, 2) AS total_giving
            FROM gift
            SEMI JOIN eligible_constituents USING (constituent_id)
            WHERE is_hard_credit
            GROUP BY constituent_id
            HAVING total_giving > 0))
