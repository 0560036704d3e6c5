-- How the points of each score component are distributed.
-- uses: affinity_score, propensity_score
SELECT layer, component, points, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY layer, component) AS row_share
FROM (UNPIVOT (SELECT 'affinity_score' AS layer, * EXCLUDE (total_affinity_score) FROM affinity_score
               UNION ALL BY NAME
               SELECT 'propensity_score' AS layer, * EXCLUDE (total_propensity_score)
               FROM propensity_score)
      ON COLUMNS('_(score|penalty)$') INTO NAME component VALUE points)
GROUP BY layer, component, points
