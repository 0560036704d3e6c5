-- The rows and the people in each layer.
-- uses: unified_prospect_model
SELECT layer, count(id) AS row_count, count(DISTINCT id) AS constituents
FROM (SELECT 'giving_summary' AS layer, list(constituent_id) AS ids FROM giving_summary
      UNION ALL SELECT 'engagement_summary', list(constituent_id) FROM engagement_summary
      UNION ALL SELECT 'external_giving_summary', list(constituent_id) FROM external_giving_summary
      UNION ALL SELECT 'affinity_score', list(constituent_id) FROM affinity_score
      UNION ALL SELECT 'propensity_score', list(constituent_id) FROM propensity_score
      UNION ALL SELECT 'unified_prospect_model', list(constituent_id) FROM unified_prospect_model),
     unnest(ifnull(ids, [NULL])) AS each (id)
GROUP BY layer
