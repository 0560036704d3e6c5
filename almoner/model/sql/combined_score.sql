-- Each eligible record's two scores and their mean.
-- uses: scored_records
SELECT constituent_id, total_affinity_score, total_propensity_score, combined_score
FROM scored_records
