-- The grade of each pair of eligible record and assignment.
-- uses: graded_records
SELECT constituent_id, assignment_id, combined_score, prospect_grade FROM graded_records
