-- Each id with all ids that it reaches through shared gifts.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.constituent_id AS id, b.constituent_id AS other
    FROM gift AS a JOIN gift AS b USING (gift_id)
), reached AS (
    SELECT constituent_id, constituent_id AS id FROM gift
    UNION
    SELECT constituent_id, other FROM reached JOIN links USING (id)
)
SELECT constituent_id, min(id) AS group_id, count(*) AS group_size,
       (sum(giving) FILTER (id = constituent_id))::DECIMAL(25, 2) AS own_giving,
       sum(giving)::DECIMAL(25, 2) AS group_giving
FROM reached
JOIN (SELECT constituent_id AS id, ifnull(sum(gift_amount) FILTER (is_hard_credit), 0) AS giving
      FROM gift GROUP BY ALL) USING (id)
GROUP BY ALL
