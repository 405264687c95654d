-- Days up to 2024-06-15, after a visitor's first watched day, that no assignment covers,
-- listed one by one and joined into unbroken runs.
WITH watches AS (
    SELECT DISTINCT alien_info_id, start_date, least(coalesce(end_date, DATE '2024-06-15'), DATE '2024-06-15') AS end_date
    FROM agent_alien
    WHERE alien_info_id IN (SELECT id FROM alien_info WHERE alien_status_id = 2)
),
covered AS (
    SELECT DISTINCT alien_info_id, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
    FROM watches WHERE start_date <= end_date
),
days AS (
    SELECT alien_info_id, CAST(unnest(generate_series(min(day), DATE '2024-06-15', INTERVAL 1 DAY)) AS DATE) AS day
    FROM covered GROUP BY alien_info_id
),
free AS (
    SELECT alien_info_id, day, day - CAST(row_number() OVER (PARTITION BY alien_info_id ORDER BY day) AS INTEGER) AS run
    FROM (SELECT * FROM days EXCEPT SELECT * FROM covered)
)
SELECT alien_info_id, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS days
FROM free
GROUP BY alien_info_id, run
