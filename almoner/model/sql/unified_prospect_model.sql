-- The reporting table: graded records beside their zero-filled summaries.
-- uses: graded_records, giving_summary, engagement_summary, external_giving_summary
SELECT constituent_id, full_name, first_name, last_name, class_year, degree_type, constituent_type,
       city, state, research_rating, research_rating_amt, affiliation_flag,
       activity.* EXCLUDE (constituent_id),
       total_affinity_score, total_propensity_score, combined_score, prospect_grade, assigned_to,
       status AS assignment_status, stage AS prospect_stage, updated_at AS record_last_updated
FROM graded_records
JOIN (SELECT constituent_id, ifnull(COLUMNS(* EXCLUDE (constituent_id)), 0)
      FROM (SELECT constituent_id,
                   total_gift_count AS gift_count, giving_years, lifetime_giving, largest_gift,
                   avg_gift, most_recent_fy, campaign_giving_years, has_major_gift,
                   has_leadership_gift, recent_giver_flag AS recent_giver,
                   total_visits, total_engagements, recent_visit_flag, most_recent_engagement_fy,
                   total_ext_gifts AS ext_gift_count, total_orgs_supported AS ext_orgs_count,
                   largest_ext_gift AS ext_largest_gift, higher_ed_gift_count,
                   has_nonprofit_affiliation, recent_ext_giver_flag AS ext_recent_giver
            FROM (SELECT DISTINCT constituent_id FROM constituent)
            LEFT JOIN giving_summary USING (constituent_id)
            LEFT JOIN engagement_summary USING (constituent_id)
            LEFT JOIN external_giving_summary USING (constituent_id))
     ) AS activity USING (constituent_id)
