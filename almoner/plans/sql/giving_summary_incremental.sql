-- After the last delivery, the stored summary is that of all gifts.
-- uses: giving_summary
SELECT * FROM giving_summary
