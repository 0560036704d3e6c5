-- Head counts per giving level, moved on year by year with the campaign's transition shares.
-- uses: campaign_gifts
WITH RECURSIVE person_years AS (
    SELECT constituent_id, fiscal_year, ifnull(level, 'None') AS state, giving,
           lead(state) OVER (PARTITION BY constituent_id ORDER BY fiscal_year) AS next_state
    FROM (SELECT DISTINCT constituent_id, unnest(generate_series(2008, 2017)) AS fiscal_year
          FROM campaign_gifts)
    LEFT JOIN (SELECT constituent_id, fiscal_year, sum(gift_amount) AS giving,
                      max(if(gift_level IN ('Leadership', 'Major'), gift_level, 'Annual')) AS level
               FROM campaign_gifts GROUP BY ALL) USING (constituent_id, fiscal_year)
), states AS (
    SELECT state, count(*) FILTER (fiscal_year = 2017)::DOUBLE AS people, count(next_state) AS followed,
           ifnull(sum(giving)::DOUBLE / count(*), 0) AS mean_giving
    FROM unnest(['None', 'Annual', 'Leadership', 'Major']) AS names (state)
    LEFT JOIN person_years USING (state)
    GROUP BY ALL
), shares AS (
    SELECT state, next_state, count(*) / any_value(followed) AS share
    FROM person_years JOIN states USING (state) WHERE next_state IS NOT NULL GROUP BY ALL
    UNION ALL SELECT state, state, (followed = 0)::INT FROM states
), projected AS (
    SELECT 2017 AS fiscal_year, state, people FROM states
    UNION ALL
    SELECT fiscal_year + 1, next_state, sum(people * share)
    FROM projected JOIN shares USING (state) WHERE fiscal_year < 2027 GROUP BY ALL
)
SELECT fiscal_year, state AS giving_state, projected.people AS expected_people,
       projected.people * mean_giving AS expected_giving
FROM projected JOIN states USING (state)
WHERE fiscal_year > 2017
