-- agent_roster: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT p.agent_info_id, p.alien_info_id, u.username, u.user_photo, a.departure_date
FROM (SELECT DISTINCT agent_info_id, alien_info_id FROM agent_alien) p
JOIN alien_info a ON a.id = p.alien_info_id AND a.alien_status_id = 2
JOIN app_user u ON u.id = a.user_id
