-- Each record's stored capacity amount beside the lower bound of its label.
SELECT constituent_id, research_rating, research_rating_amt,
       try_cast(replace(regexp_extract(research_rating, '^ *\$?((?:\d,*){1,13}) *([-+]|$)', 1), ',', '')
                AS DECIMAL(15, 2)) AS derived_amt,
       CASE WHEN research_rating IS NULL THEN 'no_label'
            WHEN derived_amt IS NULL THEN 'unreadable'
            WHEN research_rating_amt IS NULL THEN 'missing'
            ELSE if(research_rating_amt = derived_amt, 'agrees', 'differs') END AS finding
FROM constituent
