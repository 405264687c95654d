-- check_request_roles: what the job returns, stated in DuckDB SQL over the snapshot's tables.
WITH flags AS (
    SELECT user_id, bool_or(role_id = 1) AS is_agent, bool_or(role_id = 2) AS is_alien
    FROM user_roles WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT 'check_request_roles' AS rule, 'request' AS table_name, r.id AS row_id, 'creator_id' AS column_name
FROM request r LEFT JOIN flags f ON f.user_id = r.creator_id
WHERE r.creator_id IS NOT NULL
  AND ((r.type_id = 1 AND NOT coalesce(f.is_alien, false))
       OR (r.type_id BETWEEN 2 AND 4 AND NOT coalesce(f.is_agent, false)))
UNION ALL
SELECT 'check_request_roles', 'request', r.id, 'executor_id'
FROM request r LEFT JOIN flags f ON f.user_id = r.executor_id
WHERE r.executor_id IS NOT NULL AND NOT coalesce(f.is_agent, false)
