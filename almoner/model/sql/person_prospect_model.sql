-- One ranked and graded row per eligible person.
-- uses: scored_records, giving_summary
SELECT people.*, ifnull(lifetime_giving, 0) AS lifetime_giving,
       row_number() OVER best_first AS score_rank,
       (ntile(10) OVER best_first)::INT AS decile,
       ['A', 'B', 'C', 'D'][ntile(4) OVER best_first] AS prospect_grade,
       assigned_to, status AS assignment_status, stage AS prospect_stage
FROM (SELECT constituent_id, max(total_affinity_score) AS total_affinity_score,
             max(total_propensity_score) AS total_propensity_score,
             max(combined_score) AS combined_score, max(research_rating_amt) AS research_rating_amt
      FROM scored_records
      GROUP BY ALL) AS people
LEFT JOIN giving_summary USING (constituent_id)
LEFT JOIN (SELECT DISTINCT ON (constituent_id) *
           FROM prospect_assignment
           ORDER BY assignment_date DESC NULLS LAST, created_at DESC NULLS LAST, assignment_id DESC,
               status DESC NULLS LAST, stage DESC NULLS LAST, assigned_to DESC NULLS LAST
          ) USING (constituent_id)
WINDOW best_first AS (ORDER BY combined_score DESC, constituent_id)
