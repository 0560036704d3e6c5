-- Each eligible record, whole, with its own three scores.
-- uses: eligible_constituents, affinity_score, propensity_score
SELECT record.*, total_affinity_score, total_propensity_score,
       ((total_affinity_score + total_propensity_score) * 0.5)::DECIMAL(4, 2) AS combined_score
FROM eligible_constituents AS record
JOIN (SELECT DISTINCT constituent_id, total_propensity_score FROM propensity_score)
    USING (constituent_id)
JOIN (SELECT DISTINCT constituent_id, constituent_type, affiliation_score, total_affinity_score
      FROM affinity_score) AS own
    ON own.constituent_id = record.constituent_id
    AND own.constituent_type IS NOT DISTINCT FROM record.constituent_type
    AND own.affiliation_score = (record.affiliation_flag IS TRUE)::INT
