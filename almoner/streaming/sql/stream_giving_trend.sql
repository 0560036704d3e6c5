-- Once all gifts have arrived, the report is that of the whole table.
-- uses: giving_trend
SELECT * FROM giving_trend
