-- roster_report_status: what the job returns, stated in DuckDB SQL over the snapshot's tables.
WITH roster AS (
    SELECT p.agent_info_id, p.alien_info_id, u.username, u.user_photo, a.departure_date
    FROM (SELECT DISTINCT agent_info_id, alien_info_id FROM agent_alien) p
    JOIN alien_info a ON a.id = p.alien_info_id AND a.alien_status_id = 2
    JOIN app_user u ON u.id = a.user_id
),
seen AS (
    SELECT DISTINCT aa.agent_info_id, aa.alien_info_id
    FROM agent_alien aa JOIN tracking_report t ON t.agent_alien_id = aa.id
    WHERE t.report_date = DATE '2024-06-15'
)
SELECT r.*, s.agent_info_id IS NOT NULL AS reported
FROM roster r
LEFT JOIN seen s ON s.agent_info_id = r.agent_info_id AND s.alien_info_id = r.alien_info_id
