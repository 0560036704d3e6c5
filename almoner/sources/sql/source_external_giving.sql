-- The gifts to other organizations.
SELECT * FROM external_giving
