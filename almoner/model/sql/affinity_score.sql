-- Each eligible record's affinity components and their sum.
-- uses: eligible_constituents, giving_summary, engagement_summary
SELECT *,
       amount_score + consistency_score + constituent_score + recency_score + visit_score
           + recent_visit_score + affiliation_score + declined_opp_penalty AS total_affinity_score
FROM (SELECT constituent_id, full_name, constituent_type, research_rating, research_rating_amt,
             greatest(3 * has_major_gift, 2 * has_leadership_gift, has_annual_gift, 0) AS amount_score,
             ifnull(consistency_score, 0) AS consistency_score,
             ifnull(type_points, 0) AS constituent_score,
             ifnull(recent_giver_flag, 0) AS recency_score,
             (total_visits > 0 IS TRUE)::INT AS visit_score,
             ifnull(recent_visit_flag, 0) AS recent_visit_score,
             (affiliation_flag IS TRUE)::INT AS affiliation_score,
             ifnull(penalty, 0) AS declined_opp_penalty
      FROM eligible_constituents
      LEFT JOIN (VALUES ('Alumni UG', 3), ('Alumni Grad', 2), ('Parent', 1))
          AS points (constituent_type, type_points) USING (constituent_type)
      LEFT JOIN giving_summary USING (constituent_id)
      LEFT JOIN engagement_summary USING (constituent_id)
      LEFT JOIN (SELECT DISTINCT constituent_id, -2 AS penalty
                 FROM engagement WHERE engagement_type = 'Declined Opp') USING (constituent_id))
