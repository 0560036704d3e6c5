-- Every gift comes back as it was stored.
SELECT *
FROM gift
