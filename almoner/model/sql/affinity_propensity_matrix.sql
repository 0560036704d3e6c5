-- The population by its two scores.
-- uses: person_prospect_model
SELECT total_affinity_score, total_propensity_score, count(*) AS people,
       count(*) FILTER (lifetime_giving > 0) AS donors,
       count(*) FILTER (is_free) AS unmanaged,
       count(*) FILTER (is_free AND research_rating_amt >= 500000) AS unmanaged_high_capacity,
       ifnull(sum(research_rating_amt) FILTER (is_free), 0)::DECIMAL(25, 2) AS unmanaged_capacity,
       sum(lifetime_giving)::DECIMAL(25, 2) AS lifetime_giving
FROM (SELECT *, ifnull(assignment_status, 'Prospect') = 'Prospect' AS is_free
      FROM person_prospect_model)
GROUP BY ALL
