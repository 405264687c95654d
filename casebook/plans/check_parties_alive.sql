-- check_parties_alive: what the job returns, stated in DuckDB SQL over the snapshot's tables.
WITH dead AS (
    SELECT user_id FROM agent_info WHERE user_id IS NOT NULL GROUP BY user_id HAVING NOT bool_or(coalesce(is_alive, false))
)
SELECT 'check_parties_alive' AS rule, 'request' AS table_name, id AS row_id, 'creator_id' AS column_name
FROM request WHERE creator_id IN (SELECT user_id FROM dead)
UNION ALL
SELECT 'check_parties_alive', 'request', id, 'executor_id'
FROM request WHERE executor_id IN (SELECT user_id FROM dead)
