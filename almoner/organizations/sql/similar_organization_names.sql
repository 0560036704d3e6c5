-- Pairs of normalized names that share at least four fifths of their trigrams.
WITH grams AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size
    FROM (SELECT DISTINCT name, substr(name, unnest(range(1, length(name) - 1)), 3) AS gram
          FROM (SELECT DISTINCT trim(regexp_replace(lower(organization_name), ' +', ' ', 'g'), ' ')
                FROM external_giving) AS names (name))
)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams AS a JOIN grams AS b ON a.gram = b.gram AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
