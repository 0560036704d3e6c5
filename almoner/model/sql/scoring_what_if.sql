-- People by their grade today and under each alternative rule.
-- uses: person_prospect_model, affinity_score, propensity_score, external_giving_summary
WITH outright AS (
    SELECT constituent_id,
           count(DISTINCT fiscal_year) FILTER (fiscal_year BETWEEN 2010 AND 2016) AS years,
           ifnull(max(list_position(['Annual', 'Leadership', 'Major'], gift_level)), 0)
               + (years >= 3)::INT + (years >= 5)::INT
               + list_has_any(list(fiscal_year), [2015, 2016])::INT AS outright_points
    FROM gift WHERE is_hard_credit AND gift_type = 'Outright'
    GROUP BY constituent_id
), points AS (
    SELECT constituent_id, prospect_grade AS base_grade,
           total_affinity_score + total_propensity_score AS base,
           base - higher_ed_bonus_score
               + greatest(large_gift_bonus, (higher_ed_gift_count >= 10)::INT, 0) AS higher_ed_only,
           base - declined_opp_penalty AS no_penalty,
           base - gift_points + ifnull(outright_points, 0) AS outright_only,
           2 * total_affinity_score + 3 * total_propensity_score AS equal_scales
    FROM person_prospect_model
    JOIN (SELECT DISTINCT constituent_id, declined_opp_penalty,
                 amount_score + consistency_score + recency_score AS gift_points
          FROM affinity_score) USING (constituent_id)
    JOIN (SELECT DISTINCT constituent_id, higher_ed_bonus_score FROM propensity_score)
        USING (constituent_id)
    LEFT JOIN outright USING (constituent_id)
    LEFT JOIN external_giving_summary USING (constituent_id)
    LEFT JOIN (SELECT DISTINCT constituent_id, 2 AS large_gift_bonus FROM external_giving
               WHERE org_category = 'Higher Ed' AND high_gift_amount >= 10000) USING (constituent_id)
)
SELECT scenario, base_grade, ['A', 'B', 'C', 'D'][tile] AS scenario_grade, count(*) AS people
FROM (SELECT *, ntile(4) OVER (PARTITION BY scenario ORDER BY total DESC, constituent_id) AS tile
      FROM (UNPIVOT points ON higher_ed_only, no_penalty, outright_only, equal_scales
            INTO NAME scenario VALUE total))
GROUP BY ALL
