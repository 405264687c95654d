-- check_living_nicknames: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT 'check_living_nicknames' AS rule, 'agent_info' AS table_name, g.id AS row_id, 'nickname' AS column_name
FROM agent_info g
WHERE g.is_alive AND EXISTS (
    SELECT 1 FROM agent_info h WHERE h.is_alive AND h.nickname = g.nickname AND h.id <> g.id)
