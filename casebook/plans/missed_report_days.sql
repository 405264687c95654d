-- Per assignment watching a visitor ON EARTH: days of 2024-05-17..2024-06-15 inside its
-- period, those with at least one report on it, those with none, and its latest report day.
WITH periods AS (
    SELECT a.id AS agent_alien_id, a.agent_info_id, a.alien_info_id,
           greatest(a.start_date, DATE '2024-05-17') AS d_from,
           least(coalesce(a.end_date, DATE '2024-06-15'), DATE '2024-06-15') AS d_to
    FROM agent_alien a
    WHERE a.alien_info_id IN (SELECT id FROM alien_info WHERE alien_status_id = 2)
),
kept AS (SELECT * FROM periods WHERE d_from <= d_to),
reported AS (
    SELECT DISTINCT r.agent_alien_id, r.report_date
    FROM tracking_report r
    JOIN kept k ON k.agent_alien_id = r.agent_alien_id
    WHERE r.report_date BETWEEN k.d_from AND k.d_to
),
per AS (
    SELECT agent_alien_id, count(*) AS n_reported, max(report_date) AS last_report_date
    FROM reported GROUP BY agent_alien_id
)
SELECT k.agent_alien_id, k.agent_info_id, k.alien_info_id,
       CAST(k.d_to - k.d_from + 1 AS BIGINT) AS n_expected,
       CAST(coalesce(p.n_reported, 0) AS BIGINT) AS n_reported,
       CAST(k.d_to - k.d_from + 1 - coalesce(p.n_reported, 0) AS BIGINT) AS n_missing,
       p.last_report_date
FROM kept k LEFT JOIN per p USING (agent_alien_id)
