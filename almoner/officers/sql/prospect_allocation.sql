-- The n-th candidate beside the n-th free place in the officers' portfolios.
-- uses: person_prospect_model
SELECT constituent_id, score_rank, proposed_officer, portfolio_size
FROM (SELECT *, row_number() OVER (ORDER BY score_rank) AS turn
      FROM person_prospect_model
      WHERE prospect_grade = 'A' AND ifnull(assignment_status, 'Prospect') = 'Prospect')
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY portfolio_size, proposed_officer) AS turn
           FROM (SELECT assigned_to AS proposed_officer,
                        unnest(generate_series(count(*) + 1, 100))::INT AS portfolio_size
                 FROM person_prospect_model
                 WHERE assignment_status = 'Active' AND assigned_to IS NOT NULL
                 GROUP BY assigned_to)) USING (turn)
