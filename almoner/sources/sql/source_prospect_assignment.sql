-- The gift officers' assignments.
SELECT * FROM prospect_assignment
