-- Each cohort of first-time donors, year by year.
-- uses: donor_years
SELECT first_year AS cohort_fy, fiscal_year, cohort_size, count(*) AS active_donors,
       count(*) / cohort_size AS active_share, sum(giving)::DECIMAL(25, 2) AS giving,
       sum(sum(giving)) OVER (PARTITION BY first_year ORDER BY fiscal_year)::DOUBLE / cohort_size
           AS value_per_donor
FROM donor_years
JOIN (SELECT first_year, count(DISTINCT constituent_id) AS cohort_size FROM donor_years GROUP BY ALL)
    USING (first_year)
GROUP BY first_year, fiscal_year, cohort_size
