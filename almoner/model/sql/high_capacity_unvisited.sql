-- The rows of the upper two grades with a high rating and no visit.
-- uses: unified_prospect_model
SELECT constituent_id, full_name, constituent_type, research_rating, research_rating_amt,
       prospect_grade, total_affinity_score, total_propensity_score, lifetime_giving, ext_largest_gift
FROM unified_prospect_model
WHERE prospect_grade <= 'B' AND research_rating_amt >= 500000 AND total_visits = 0
ORDER BY research_rating_amt DESC, combined_score DESC, constituent_id, prospect_grade
