-- Active assignments by the officer's grade and the model's best grade.
-- uses: graded_records
SELECT prospect_grade AS stored_grade, model_grade, count(*) AS assignment_rows,
       count(DISTINCT constituent_id) AS constituents,
       CASE WHEN model_grade IS NULL OR (stored_grade IN ('A', 'B', 'C', 'D')) IS NOT TRUE
                THEN 'not_comparable'
            WHEN model_grade = stored_grade THEN 'same'
            ELSE if(model_grade < stored_grade, 'model_better', 'model_worse') END AS verdict
FROM prospect_assignment
LEFT JOIN (SELECT constituent_id, min(prospect_grade) AS model_grade FROM graded_records GROUP BY ALL)
    USING (constituent_id)
WHERE status = 'Active'
GROUP BY stored_grade, model_grade
