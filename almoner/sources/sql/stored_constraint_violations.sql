-- The rows of the source tables that break each declared constraint.
-- uses: declared_columns, source_constituent
SELECT table_name, column_name, rule,
       count(record) FILTER (if(rule = 'required', (record ->> column_name) IS NULL,
                                length(record ->> column_name) > max_length)) AS violations
FROM (SELECT *, unnest(if(kind = 'id', ['required', 'length'], ['length'])) AS rule
      FROM declared_columns WHERE max_length IS NOT NULL)
LEFT JOIN (SELECT 'constituent' AS table_name, to_json(t) AS record FROM source_constituent AS t
           UNION ALL SELECT 'gift', to_json(t) FROM gift AS t
           UNION ALL SELECT 'engagement', to_json(t) FROM engagement AS t
           UNION ALL SELECT 'external_giving', to_json(t) FROM external_giving AS t
           UNION ALL SELECT 'prospect_assignment', to_json(t) FROM prospect_assignment AS t
          ) USING (table_name)
GROUP BY ALL
