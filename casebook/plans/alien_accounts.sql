-- alien_accounts: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT a.user_id, a.id AS alien_info_id, a.departure_date,
       CASE a.alien_status_id WHEN 1 THEN 'NOT ON EARTH' WHEN 2 THEN 'ON EARTH'
            WHEN 3 THEN 'DEPORTED' WHEN 4 THEN 'NEUTRALIZED' END AS status
FROM alien_info a
WHERE a.alien_status_id IN (1, 2, 3, 4)
  AND a.user_id IN (SELECT r.user_id FROM user_roles r JOIN app_user u ON u.id = r.user_id WHERE r.role_id = 2)
