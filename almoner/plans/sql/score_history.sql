-- Everyone scored afresh for each year from 2012 through 2018, on the activity up to that year.
-- uses: affinity_score
WITH years AS (
    SELECT unnest(generate_series(2012, 2018))::INT AS as_of_fy
), from_gifts AS (
    SELECT constituent_id, as_of_fy,
           count(DISTINCT fiscal_year) FILTER (fiscal_year > as_of_fy - 7) AS giving_years,
           ifnull(max(list_position(['Annual', 'Leadership', 'Major'], gift_level)), 0)
               + (giving_years >= 3)::INT + (giving_years >= 5)::INT
               + (max(fiscal_year) > as_of_fy - 2)::INT AS gift_points
    FROM gift JOIN years ON fiscal_year <= as_of_fy
    WHERE is_hard_credit
    GROUP BY constituent_id, as_of_fy
), from_contacts AS (
    SELECT constituent_id, as_of_fy,
           max(fiscal_year) FILTER (engagement_type = 'Personal Visit') AS last_visit,
           (last_visit IS NOT NULL)::INT + (last_visit > as_of_fy - 3 IS TRUE)::INT
               - 2 * list_contains(list(engagement_type), 'Declined Opp')::INT AS contact_points
    FROM engagement JOIN years ON fiscal_year <= as_of_fy
    GROUP BY constituent_id, as_of_fy
), from_elsewhere AS (
    SELECT constituent_id, as_of_fy, ifnull(max(high_gift_amount), 0) AS largest,
           count(DISTINCT ext_gift_id) FILTER (org_category = 'Higher Ed') AS to_higher_ed,
           (largest >= 1000)::INT + (largest >= 10000)::INT + (max(gift_year) > as_of_fy - 6)::INT
               + (count(DISTINCT organization_name) >= 5)::INT
               + (count(DISTINCT ext_gift_id) >= 10)::INT + (bool_or(is_nonprofit) IS TRUE)::INT
               + greatest(2 * (largest >= 10000)::INT, (to_higher_ed >= 10)::INT) AS outside_points
    FROM external_giving JOIN years ON gift_year <= as_of_fy
    GROUP BY constituent_id, as_of_fy
)
SELECT *, (combined_score - lag(combined_score) OVER (PARTITION BY constituent_id ORDER BY as_of_fy)
          )::DECIMAL(4, 2) AS score_change
FROM (SELECT constituent_id, as_of_fy,
             record_points + ifnull(gift_points, 0) + ifnull(contact_points, 0) AS total_affinity_score,
             ifnull(outside_points, 0) AS total_propensity_score,
             ((total_affinity_score + total_propensity_score) * 0.5)::DECIMAL(4, 2) AS combined_score
      FROM (SELECT constituent_id, max(constituent_score + affiliation_score) AS record_points,
                   unnest(generate_series(2012, 2018))::INT AS as_of_fy
            FROM affinity_score GROUP BY constituent_id)
      LEFT JOIN from_gifts USING (constituent_id, as_of_fy)
      LEFT JOIN from_contacts USING (constituent_id, as_of_fy)
      LEFT JOIN from_elsewhere USING (constituent_id, as_of_fy))
