-- Participation, giving and affinity per constituent type.
-- uses: unified_prospect_model
SELECT constituent_type, people AS total_constituents, donors AS total_donors,
       round((donors * 10000 // people) * 0.01, 1)::DECIMAL(4, 1) AS donor_participation_rate,
       giving::DECIMAL(25, 2) AS total_lifetime_giving,
       round(((giving * 1000)::HUGEINT // n)::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(25, 2)
           AS avg_lifetime_giving,
       round((affinity * 1000 // n)::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(4, 2) AS avg_affinity_score
FROM (SELECT constituent_type, count(*) AS n, count(DISTINCT constituent_id) AS people,
             count(DISTINCT constituent_id) FILTER (lifetime_giving > 0) AS donors,
             sum(lifetime_giving) AS giving, sum(total_affinity_score) AS affinity
      FROM unified_prospect_model
      GROUP BY ALL)
ORDER BY giving DESC, constituent_type NULLS LAST
