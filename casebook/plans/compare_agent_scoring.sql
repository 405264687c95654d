-- Each report beside every other agent's reports on the same visitor in the same month.
WITH scored AS (
    SELECT r.id, a.agent_info_id, a.alien_info_id, date_trunc('month', r.report_date) AS month, r.behavior
    FROM (SELECT DISTINCT id, agent_alien_id, report_date, behavior FROM tracking_report) r
    JOIN agent_alien a ON a.id = r.agent_alien_id
    WHERE r.behavior BETWEEN 0 AND 10
),
beside AS (
    SELECT s.id, s.agent_info_id, s.behavior, avg(p.behavior) AS peer_score
    FROM scored s
    JOIN scored p ON p.alien_info_id = s.alien_info_id AND p.month = s.month AND p.agent_info_id <> s.agent_info_id
    GROUP BY s.id, s.agent_info_id, s.behavior
)
SELECT agent_info_id, count(*) AS n_reports, avg(behavior) AS avg_score, avg(peer_score) AS avg_peer_score
FROM beside
GROUP BY agent_info_id
