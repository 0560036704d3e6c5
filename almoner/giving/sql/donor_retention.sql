-- Each campaign year's new, retained, reactivated and lost donors.
-- uses: donor_years
SELECT fiscal_year::INT AS fiscal_year, count(first_year) AS donors,
       count(*) FILTER (first_year = fiscal_year) AS new_donors,
       count(first_year) FILTER (gave_before) AS retained_donors,
       donors - new_donors - retained_donors AS reactivated_donors,
       count(gave_before) - retained_donors AS lapsed_donors,
       retained_donors / nullif(count(gave_before), 0) AS retention_rate
FROM generate_series(2008, 2017) AS years (fiscal_year)
LEFT JOIN (SELECT *
           FROM donor_years
           FULL JOIN (SELECT constituent_id, fiscal_year + 1 AS fiscal_year, true AS gave_before
                      FROM donor_years) USING (constituent_id, fiscal_year)) USING (fiscal_year)
GROUP BY fiscal_year
