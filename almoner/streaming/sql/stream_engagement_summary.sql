-- Once all contacts have arrived, the summary is that of the whole table.
-- uses: engagement_summary
SELECT * FROM engagement_summary
