-- Each person's runs of contacts without a gap of over 365 days.
SELECT constituent_id, min(engagement_date) AS start_date, max(engagement_date) AS end_date,
       count(DISTINCT engagement_id) AS contacts,
       count(DISTINCT engagement_id) FILTER (engagement_type = 'Personal Visit') AS visits,
       count(*) FILTER (engagement_type = 'Declined Opp') > 0 AS declined
FROM (SELECT *, count(*) FILTER (gap > 365)
                    OVER (PARTITION BY constituent_id ORDER BY engagement_date) AS episode
      FROM (SELECT *, engagement_date - lag(engagement_date)
                          OVER (PARTITION BY constituent_id ORDER BY engagement_date) AS gap
            FROM engagement WHERE engagement_date IS NOT NULL))
GROUP BY constituent_id, episode
