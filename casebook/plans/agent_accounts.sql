-- agent_accounts: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT g.user_id, g.id AS agent_info_id, g.nickname, g.is_alive
FROM agent_info g
WHERE g.user_id IN (SELECT r.user_id FROM user_roles r JOIN app_user u ON u.id = r.user_id WHERE r.role_id = 1)
