-- Each campaign year's change in giving, by how each donor moved from the year before.
-- uses: donor_years
SELECT fiscal_year,
       CASE WHEN giving IS NULL THEN 'lapsed'
            WHEN prior IS NULL THEN if(first_year = fiscal_year, 'new', 'reactivated')
            ELSE ['downgraded', 'level', 'upgraded'][sign(giving - prior) + 2] END AS movement,
       count(*) AS donors,
       sum(ifnull(giving, 0) - ifnull(prior, 0))::DECIMAL(25, 2) AS giving_change
FROM donor_years
FULL JOIN (SELECT constituent_id, fiscal_year + 1 AS fiscal_year, giving AS prior FROM donor_years)
    USING (constituent_id, fiscal_year)
WHERE fiscal_year BETWEEN 2008 AND 2017
GROUP BY ALL
