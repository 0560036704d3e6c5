-- The people after each id's last change.
SELECT constituent_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
       * EXCLUDE (constituent_id, first_name, last_name)
FROM (SELECT * FROM constituent ANTI JOIN constituent_change USING (constituent_id)
      UNION ALL
      SELECT * EXCLUDE (change_id, change_type)
      FROM constituent_change
      QUALIFY row_number() OVER (PARTITION BY constituent_id ORDER BY change_id DESC) = 1
          AND change_type <> 'delete')
