-- Once all changes have arrived, the table is as if they were merged in one go.
-- uses: constituent_upsert
SELECT * FROM constituent_upsert
