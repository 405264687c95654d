-- Visitors ON EARTH whose valid reports over 2024-05-17..2024-06-15 average below 3, with
-- no pending sanction request on any form of their account.
WITH reports AS (
    SELECT DISTINCT id, agent_alien_id, report_date, behavior FROM tracking_report
    WHERE report_date BETWEEN DATE '2024-05-17' AND DATE '2024-06-15' AND behavior BETWEEN 0 AND 10
),
per_visitor AS (
    SELECT a.alien_info_id, count(*) AS n_reports, CAST(sum(r.behavior) AS DOUBLE) / count(*) AS avg_behavior
    FROM reports r JOIN agent_alien a ON a.id = r.agent_alien_id
    GROUP BY a.alien_info_id
),
pending AS (
    SELECT DISTINCT f.user_id
    FROM request q JOIN alien_form f ON f.id = q.alien_form_id
    WHERE q.type_id BETWEEN 2 AND 4 AND q.status_id = 1
)
SELECT p.alien_info_id, i.user_id, CAST(p.n_reports AS BIGINT) AS n_reports, p.avg_behavior
FROM per_visitor p
JOIN alien_info i ON i.id = p.alien_info_id AND i.alien_status_id = 2
WHERE p.avg_behavior < 3.0
  AND (i.user_id IS NULL OR i.user_id NOT IN (SELECT user_id FROM pending WHERE user_id IS NOT NULL))
