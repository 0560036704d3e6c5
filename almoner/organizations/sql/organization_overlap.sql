-- Pairs of organizations with two or more supporters in common.
WITH rolls AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS supporters
    FROM (SELECT DISTINCT organization_name AS name, constituent_id FROM external_giving)
)
SELECT a.name AS organization_a, b.name AS organization_b, count(*) AS shared_supporters,
       a.supporters AS supporters_a, b.supporters AS supporters_b,
       count(*) / (a.supporters + b.supporters - count(*)) AS overlap
FROM rolls AS a JOIN rolls AS b ON a.constituent_id = b.constituent_id AND a.name < b.name
GROUP BY a.name, b.name, a.supporters, b.supporters
HAVING count(*) >= 2
