-- Giving by percent of donors, the largest first.
SELECT percentile::INT AS percentile, count(*) AS donors, min(total) AS smallest_total,
       max(total) AS largest_total, sum(total)::DECIMAL(25, 2) AS giving,
       sum(total)::DOUBLE / sum(sum(total)) OVER () AS giving_share,
       sum(sum(total)) OVER (ORDER BY percentile)::DOUBLE / sum(sum(total)) OVER () AS cumulative_share
FROM (SELECT sum(gift_amount)::DECIMAL(25, 2) AS total,
             ntile(100) OVER (ORDER BY total DESC) AS percentile
      FROM gift WHERE is_hard_credit
      GROUP BY constituent_id HAVING total > 0)
GROUP BY percentile
