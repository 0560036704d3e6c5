-- The people on file, with their generated full name.
SELECT constituent_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
       * EXCLUDE (constituent_id, first_name, last_name)
FROM constituent
