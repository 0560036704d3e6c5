-- Each grade's size and means. A mean is cut to thousandths in integers, then rounded once.
-- uses: unified_prospect_model
SELECT prospect_grade, n AS prospect_count,
       round((affinity // n)::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(4, 2) AS avg_affinity_score,
       round((propensity // n)::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(4, 2) AS avg_propensity_score,
       round((combined // n)::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(4, 2) AS avg_combined_score,
       round((giving // n)::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(25, 2) AS avg_lifetime_giving,
       majors AS count_with_major_gift
FROM (SELECT prospect_grade, count(*) AS n, sum(has_major_gift)::BIGINT AS majors,
             sum(total_affinity_score) * 1000 AS affinity,
             sum(total_propensity_score) * 1000 AS propensity,
             (sum(combined_score) * 1000)::HUGEINT AS combined,
             (sum(lifetime_giving) * 1000)::HUGEINT AS giving
      FROM unified_prospect_model
      GROUP BY ALL)
ORDER BY prospect_grade
