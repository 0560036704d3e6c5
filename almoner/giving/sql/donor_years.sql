-- What each donor gave in each fiscal year with a hard-credit gift.
SELECT constituent_id, fiscal_year, ifnull(sum(gift_amount), 0)::DECIMAL(25, 2) AS giving,
       min(fiscal_year) OVER (PARTITION BY constituent_id) AS first_year
FROM gift
WHERE is_hard_credit AND fiscal_year IS NOT NULL
GROUP BY constituent_id, fiscal_year
