-- agent_caseload: what the job returns, stated in DuckDB SQL over the snapshot's tables.
WITH roster AS (
    SELECT p.agent_info_id, p.alien_info_id
    FROM (SELECT DISTINCT agent_info_id, alien_info_id FROM agent_alien) p
    JOIN alien_info a ON a.id = p.alien_info_id AND a.alien_status_id = 2
    JOIN app_user u ON u.id = a.user_id
),
seen AS (
    SELECT DISTINCT aa.agent_info_id, aa.alien_info_id
    FROM agent_alien aa JOIN tracking_report t ON t.agent_alien_id = aa.id
    WHERE t.report_date = DATE '2024-06-15'
),
per_agent AS (
    SELECT r.agent_info_id, count(*) AS n_roster, count(s.agent_info_id) AS n_reported
    FROM roster r LEFT JOIN seen s ON s.agent_info_id = r.agent_info_id AND s.alien_info_id = r.alien_info_id
    GROUP BY r.agent_info_id
),
recent AS (
    SELECT aa.agent_info_id, count(DISTINCT t.id) AS n
    FROM tracking_report t JOIN agent_alien aa ON aa.id = t.agent_alien_id
    WHERE t.report_date BETWEEN DATE '2024-06-15' - INTERVAL 29 DAY AND DATE '2024-06-15'
    GROUP BY aa.agent_info_id
)
SELECT p.agent_info_id, p.n_roster, p.n_reported, p.n_roster - p.n_reported AS n_missing,
       coalesce(r.n, 0) AS n_reports_30d
FROM per_agent p LEFT JOIN recent r ON r.agent_info_id = p.agent_info_id
