-- check_unique: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT 'check_unique' AS rule, 'planet' AS table_name, id AS row_id, 'id' AS column_name
FROM planet GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'check_unique' AS rule, 'skill' AS table_name, id AS row_id, 'id' AS column_name
FROM skill GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'check_unique' AS rule, 'profession' AS table_name, id AS row_id, 'id' AS column_name
FROM profession GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'check_unique' AS rule, 'app_user' AS table_name, id AS row_id, 'id' AS column_name
FROM app_user GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'check_unique' AS rule, 'user_roles' AS table_name, id AS row_id, 'id' AS column_name
FROM user_roles GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'check_unique' AS rule, 'agent_info' AS table_name, id AS row_id, 'id' AS column_name
FROM agent_info GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'check_unique' AS rule, 'alien_form' AS table_name, id AS row_id, 'id' AS column_name
FROM alien_form GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'check_unique' AS rule, 'alien_info' AS table_name, id AS row_id, 'id' AS column_name
FROM alien_info GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'check_unique' AS rule, 'request' AS table_name, id AS row_id, 'id' AS column_name
FROM request GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'check_unique' AS rule, 'agent_alien' AS table_name, id AS row_id, 'id' AS column_name
FROM agent_alien GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'check_unique' AS rule, 'tracking_report' AS table_name, id AS row_id, 'id' AS column_name
FROM tracking_report GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'check_unique' AS rule, 'warning' AS table_name, id AS row_id, 'id' AS column_name
FROM warning GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'check_unique', 'app_user', x.id, 'username'
FROM app_user x WHERE x.username IS NOT NULL AND (SELECT count(*) FROM app_user y WHERE x.username = y.username) > 1
UNION ALL
SELECT DISTINCT 'check_unique', 'planet', x.id, 'name'
FROM planet x WHERE x.name IS NOT NULL AND (SELECT count(*) FROM planet y WHERE x.name = y.name) > 1
UNION ALL
SELECT DISTINCT 'check_unique', 'skill', x.id, 'name'
FROM skill x WHERE x.name IS NOT NULL AND (SELECT count(*) FROM skill y WHERE x.name = y.name) > 1
UNION ALL
SELECT DISTINCT 'check_unique', 'profession', x.id, 'name'
FROM profession x WHERE x.name IS NOT NULL AND (SELECT count(*) FROM profession y WHERE x.name = y.name) > 1
UNION ALL
SELECT DISTINCT 'check_unique', 'user_roles', x.id, 'user_id,role_id'
FROM user_roles x WHERE x.user_id IS NOT NULL AND x.role_id IS NOT NULL AND (SELECT count(*) FROM user_roles y WHERE x.user_id = y.user_id AND x.role_id = y.role_id) > 1
