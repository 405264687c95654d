-- check_watcher_alive: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT 'check_watcher_alive' AS rule, 'agent_alien' AS table_name, aa.id AS row_id, 'agent_info_id' AS column_name
FROM agent_alien aa
WHERE aa.agent_info_id IN (SELECT id FROM agent_info WHERE NOT is_alive)
