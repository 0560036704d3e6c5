-- Each eligible record's propensity components and their sum.
-- uses: eligible_constituents, external_giving_summary
SELECT constituent_id, full_name,
       (largest_ext_gift >= 1000 IS TRUE)::INT + (largest_ext_gift >= 10000 IS TRUE)::INT
           AS ext_amount_score,
       ifnull(recent_ext_giver_flag, 0) AS ext_recency_score,
       ifnull(broad_giving_flag, 0) AS ext_spread_score,
       ifnull(high_frequency_flag, 0) AS ext_frequency_score,
       ifnull(has_nonprofit_affiliation, 0) AS nonprofit_affiliation_score,
       greatest(2 * (largest_ext_gift >= 10000)::INT, (higher_ed_gift_count >= 10)::INT, 0)
           AS higher_ed_bonus_score,
       ext_amount_score + ext_recency_score + ext_spread_score + ext_frequency_score
           + nonprofit_affiliation_score + higher_ed_bonus_score AS total_propensity_score
FROM eligible_constituents
LEFT JOIN external_giving_summary USING (constituent_id)
