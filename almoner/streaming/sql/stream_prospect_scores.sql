-- Once all activity has arrived, each person has the best scores among their records.
-- uses: combined_score
SELECT constituent_id, max(COLUMNS('_score$')) FROM combined_score GROUP BY ALL
