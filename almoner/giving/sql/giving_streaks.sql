-- Each donor's runs of consecutive giving years: every start, matched with the next end.
-- uses: donor_years
WITH edges AS (
    SELECT constituent_id, fiscal_year,
           lag(fiscal_year) OVER by_year IS DISTINCT FROM fiscal_year - 1 AS starts,
           lead(fiscal_year) OVER by_year IS DISTINCT FROM fiscal_year + 1 AS ends
    FROM donor_years
    WINDOW by_year AS (PARTITION BY constituent_id ORDER BY fiscal_year)
), streaks AS (
    SELECT constituent_id, opening.fiscal_year AS first_fy, min(closing.fiscal_year) AS last_fy,
           last_fy - first_fy + 1 AS years
    FROM edges AS opening JOIN edges AS closing USING (constituent_id)
    WHERE opening.starts AND closing.ends AND closing.fiscal_year >= opening.fiscal_year
    GROUP BY constituent_id, first_fy
)
SELECT constituent_id, count(*)::INT AS streak_count, max(years) AS longest_streak,
       last(first_fy ORDER BY years, first_fy) AS longest_start_fy,
       last(last_fy ORDER BY years, first_fy) AS longest_end_fy,
       max(if(2018 BETWEEN first_fy AND last_fy, 2019 - first_fy, 0)) AS current_streak
FROM streaks
GROUP BY ALL
