-- The gifts to the institution.
SELECT * FROM gift
