-- The rows and the people in each of the model's sixteen objects.
-- uses: sql_views, top_unassigned_prospects, grade_distribution, giving_trend, type_performance
-- uses: high_capacity_unvisited
SELECT layer AS object_name, 'layer' AS kind, row_count, constituents FROM sql_views
UNION ALL SELECT 'constituent', 'table', count(*), count(DISTINCT constituent_id) FROM constituent
UNION ALL SELECT 'gift', 'table', count(*), count(DISTINCT constituent_id) FROM gift
UNION ALL SELECT 'engagement', 'table', count(*), count(DISTINCT constituent_id) FROM engagement
UNION ALL SELECT 'external_giving', 'table', count(*), count(DISTINCT constituent_id)
          FROM external_giving
UNION ALL SELECT 'prospect_assignment', 'table', count(*), count(DISTINCT constituent_id)
          FROM prospect_assignment
UNION ALL SELECT 'top_unassigned_prospects', 'report', count(*), count(DISTINCT constituent_id)
          FROM top_unassigned_prospects
UNION ALL SELECT 'grade_distribution', 'report', count(*), NULL FROM grade_distribution
UNION ALL SELECT 'giving_trend', 'report', count(*), NULL FROM giving_trend
UNION ALL SELECT 'type_performance', 'report', count(*), NULL FROM type_performance
UNION ALL SELECT 'high_capacity_unvisited', 'report', count(*), count(DISTINCT constituent_id)
          FROM high_capacity_unvisited
