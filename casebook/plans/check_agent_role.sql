-- check_agent_role: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT 'check_agent_role' AS rule, 'agent_info' AS table_name, g.id AS row_id, 'user_id' AS column_name
FROM agent_info g
WHERE NOT EXISTS (SELECT 1 FROM user_roles r WHERE r.user_id = g.user_id AND r.role_id = 1)
