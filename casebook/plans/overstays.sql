-- overstays: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT a.id AS alien_info_id, u.username, a.departure_date,
       CAST(DATE '2024-06-15' - a.departure_date AS INTEGER) AS days_over,
       (SELECT count(DISTINCT aa.agent_info_id) FROM agent_alien aa
        WHERE aa.alien_info_id = a.id AND aa.start_date <= DATE '2024-06-15'
          AND (aa.end_date IS NULL OR aa.end_date >= DATE '2024-06-15')) AS n_watchers
FROM alien_info a LEFT JOIN app_user u ON u.id = a.user_id
WHERE a.alien_status_id = 2 AND a.departure_date < DATE '2024-06-15'
