-- The hard-credit gift rows of the campaign's years.
SELECT * FROM gift WHERE is_hard_credit AND fiscal_year BETWEEN 2008 AND 2017
