-- Each officer's active portfolio.
-- uses: unified_prospect_model
SELECT assigned_to, count(DISTINCT id) AS prospects,
       count(DISTINCT id) FILTER (prospect_grade = 'A') AS grade_a_prospects,
       count(DISTINCT id) FILTER (recent_visit_flag = 1) AS recently_visited,
       count(DISTINCT id) FILTER (prospect_stage = 'Identification') AS in_identification,
       count(DISTINCT id) FILTER (prospect_stage = 'Cultivation') AS in_cultivation,
       count(DISTINCT id) FILTER (prospect_stage = 'Solicitation') AS in_solicitation,
       count(DISTINCT id) FILTER (prospect_stage = 'Stewardship') AS in_stewardship,
       ifnull(sum(research_rating_amt) FILTER (place = 1), 0)::DECIMAL(25, 2) AS rated_capacity,
       (sum(lifetime_giving) FILTER (place = 1))::DECIMAL(25, 2) AS lifetime_giving
FROM (SELECT *, constituent_id AS id,
             row_number() OVER (PARTITION BY assigned_to, constituent_id
                                ORDER BY research_rating_amt DESC NULLS LAST) AS place
      FROM unified_prospect_model WHERE assignment_status = 'Active')
GROUP BY ALL
