-- roles_of_users: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT DISTINCT r.user_id, CASE r.role_id WHEN 1 THEN 'AGENT' WHEN 2 THEN 'ALIEN' END AS role
FROM user_roles r
WHERE r.role_id IN (1, 2) AND r.user_id IN (SELECT id FROM app_user)
