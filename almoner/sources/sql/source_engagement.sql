-- The contacts.
SELECT * FROM engagement
