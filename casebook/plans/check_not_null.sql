-- check_not_null: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT DISTINCT * FROM (
SELECT 'check_not_null' AS rule, 'app_user' AS table_name, id AS row_id, 'username' AS column_name
FROM app_user WHERE username IS NULL
UNION ALL
SELECT 'check_not_null' AS rule, 'app_user' AS table_name, id AS row_id, 'passw_hash' AS column_name
FROM app_user WHERE passw_hash IS NULL
UNION ALL
SELECT 'check_not_null' AS rule, 'planet' AS table_name, id AS row_id, 'name' AS column_name
FROM planet WHERE name IS NULL
UNION ALL
SELECT 'check_not_null' AS rule, 'skill' AS table_name, id AS row_id, 'name' AS column_name
FROM skill WHERE name IS NULL
UNION ALL
SELECT 'check_not_null' AS rule, 'profession' AS table_name, id AS row_id, 'name' AS column_name
FROM profession WHERE name IS NULL
UNION ALL
SELECT 'check_not_null' AS rule, 'alien_form' AS table_name, id AS row_id, 'user_id' AS column_name
FROM alien_form WHERE user_id IS NULL
UNION ALL
SELECT 'check_not_null' AS rule, 'alien_form' AS table_name, id AS row_id, 'visit_purpose' AS column_name
FROM alien_form WHERE visit_purpose IS NULL
UNION ALL
SELECT 'check_not_null' AS rule, 'alien_form' AS table_name, id AS row_id, 'stay_time' AS column_name
FROM alien_form WHERE stay_time IS NULL
UNION ALL
SELECT 'check_not_null' AS rule, 'agent_info' AS table_name, id AS row_id, 'nickname' AS column_name
FROM agent_info WHERE nickname IS NULL
UNION ALL
SELECT 'check_not_null' AS rule, 'agent_info' AS table_name, id AS row_id, 'is_alive' AS column_name
FROM agent_info WHERE is_alive IS NULL
UNION ALL
SELECT 'check_not_null' AS rule, 'agent_alien' AS table_name, id AS row_id, 'start_date' AS column_name
FROM agent_alien WHERE start_date IS NULL
UNION ALL
SELECT 'check_not_null' AS rule, 'tracking_report' AS table_name, id AS row_id, 'report_date' AS column_name
FROM tracking_report WHERE report_date IS NULL
UNION ALL
SELECT 'check_not_null' AS rule, 'tracking_report' AS table_name, id AS row_id, 'behavior' AS column_name
FROM tracking_report WHERE behavior IS NULL
UNION ALL
SELECT 'check_not_null' AS rule, 'warning' AS table_name, id AS row_id, 'alien_id' AS column_name
FROM warning WHERE alien_id IS NULL
UNION ALL
SELECT 'check_not_null' AS rule, 'warning' AS table_name, id AS row_id, 'name' AS column_name
FROM warning WHERE name IS NULL
) v
