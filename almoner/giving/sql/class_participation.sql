-- The share of each class that gave in each campaign year, ranked within the year.
-- uses: eligible_constituents, donor_years
SELECT class_year, fiscal_year, count(*) AS alumni, count(giving) AS donors,
       ifnull(sum(giving), 0)::DECIMAL(25, 2) AS giving, donors / alumni AS participation,
       (rank() OVER (PARTITION BY fiscal_year ORDER BY participation DESC))::INT AS class_rank
FROM (SELECT DISTINCT constituent_id, class_year,
             unnest(generate_series(greatest(class_year, 2008), 2017))::INT AS fiscal_year
      FROM eligible_constituents
      WHERE constituent_type IN ('Alumni UG', 'Alumni Grad') AND class_year IS NOT NULL)
LEFT JOIN donor_years USING (constituent_id, fiscal_year)
GROUP BY class_year, fiscal_year
