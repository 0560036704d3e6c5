-- Spells of one stage per person, counted by the stage that follows them.
WITH ranked AS (
    SELECT *, list_position(['Identification', 'Cultivation', 'Solicitation', 'Stewardship'], stage) AS step
    FROM prospect_assignment
), days AS (
    SELECT * FROM ranked
    WHERE step > 0 AND assignment_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY constituent_id, assignment_date
                               ORDER BY created_at DESC NULLS LAST, assignment_id DESC, step DESC) = 1
), starts AS (
    SELECT * FROM days
    QUALIFY step IS DISTINCT FROM lag(step) OVER (PARTITION BY constituent_id ORDER BY assignment_date)
), spells AS (
    SELECT constituent_id, stage, lead(stage) OVER own AS next_stage,
           CASE sign(lead(step) OVER own - step) WHEN 1 THEN 'forward' WHEN -1 THEN 'back' ELSE 'open' END AS movement,
           greatest(lead(assignment_date, 1, DATE '2018-06-30') OVER own - assignment_date, 0) AS length
    FROM starts
    WINDOW own AS (PARTITION BY constituent_id ORDER BY assignment_date)
)
SELECT stage, next_stage, movement, count(*) AS spells, count(DISTINCT constituent_id) AS people,
       count(*) / sum(count(*)) OVER (PARTITION BY stage) AS stage_share, median(length) AS median_days
FROM spells
GROUP BY stage, next_stage, movement
