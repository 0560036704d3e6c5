-- Later giving per decile of the scores as of fiscal 2016.
-- uses: score_history
SELECT decile::INT AS decile, count(*) AS people,
       min(combined_score) AS min_score, max(combined_score) AS max_score,
       count(majors) AS donors, count(*) FILTER (majors > 0) AS major_donors,
       ifnull(sum(gave), 0)::DECIMAL(25, 2) AS later_giving,
       (count(majors) / count(*))
           / nullif(sum(count(majors)) OVER () / sum(count(*)) OVER (), 0) AS lift
FROM (SELECT *, ntile(10) OVER (ORDER BY combined_score DESC, constituent_id) AS decile
      FROM score_history WHERE as_of_fy = 2016)
LEFT JOIN (SELECT constituent_id, count(*) FILTER (gift_level = 'Major') AS majors,
                  sum(gift_amount) AS gave
           FROM gift WHERE is_hard_credit AND fiscal_year IN (2017, 2018)
           GROUP BY ALL) USING (constituent_id)
GROUP BY decile
