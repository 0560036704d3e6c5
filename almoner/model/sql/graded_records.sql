-- Each pair of scored record and assignment, with its quartile.
-- uses: scored_records
SELECT scored_records.*, assignment_id, assigned_to, status, stage,
       ['A', 'B', 'C', 'D'][ntile(4) OVER (
           ORDER BY combined_score DESC, constituent_id, assignment_id NULLS FIRST,
               full_name NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST,
               class_year NULLS FIRST, degree_type NULLS FIRST, constituent_type NULLS FIRST,
               city NULLS FIRST, state NULLS FIRST, research_rating NULLS FIRST,
               research_rating_amt NULLS FIRST, affiliation_flag NULLS FIRST,
               assigned_to NULLS FIRST, status NULLS FIRST, stage NULLS FIRST,
               updated_at NULLS FIRST)] AS prospect_grade
FROM scored_records
LEFT JOIN prospect_assignment USING (constituent_id)
