-- The 50 best rows that no officer manages.
-- uses: unified_prospect_model
SELECT * EXCLUDE (lowest_first, id_next, grade_next)
FROM (SELECT -combined_score AS lowest_first, constituent_id AS id_next, prospect_grade AS grade_next,
             constituent_id, full_name, constituent_type, research_rating, total_affinity_score,
             total_propensity_score, combined_score, prospect_grade, lifetime_giving,
             ext_largest_gift, total_visits, recent_visit_flag
      FROM unified_prospect_model
      WHERE ifnull(assignment_status, 'Prospect') = 'Prospect'
      ORDER BY ALL NULLS FIRST
      LIMIT 50)
