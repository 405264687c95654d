-- users_with_role: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT DISTINCT CASE r.role_id WHEN 1 THEN 'AGENT' WHEN 2 THEN 'ALIEN' END AS role,
       u.id, u.username, u.user_photo
FROM user_roles r JOIN app_user u ON u.id = r.user_id
WHERE r.role_id IN (1, 2)
