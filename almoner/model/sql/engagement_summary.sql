-- Each person's contacts, rolled up.
SELECT constituent_id,
       count(DISTINCT engagement_id) AS total_engagements,
       count(DISTINCT engagement_id) FILTER (is_visit) AS total_visits,
       (count(*) FILTER (is_visit AND fiscal_year BETWEEN 2014 AND 2016) > 0)::INT AS recent_visit_flag,
       max(fiscal_year) AS most_recent_engagement_fy,
       count(DISTINCT fiscal_year) AS engagement_years
FROM (SELECT *, engagement_type = 'Personal Visit' AS is_visit FROM engagement)
GROUP BY constituent_id
