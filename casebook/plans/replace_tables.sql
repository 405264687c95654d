-- replace_tables: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT 'planet' AS table_name, count(*) AS n_rows FROM planet
UNION ALL
SELECT 'skill' AS table_name, count(*) AS n_rows FROM skill
UNION ALL
SELECT 'profession' AS table_name, count(*) AS n_rows FROM profession
UNION ALL
SELECT 'app_user' AS table_name, count(*) AS n_rows FROM app_user
UNION ALL
SELECT 'user_roles' AS table_name, count(*) AS n_rows FROM user_roles
UNION ALL
SELECT 'agent_info' AS table_name, count(*) AS n_rows FROM agent_info
UNION ALL
SELECT 'alien_form' AS table_name, count(*) AS n_rows FROM alien_form
UNION ALL
SELECT 'alien_info' AS table_name, count(*) AS n_rows FROM alien_info
UNION ALL
SELECT 'request' AS table_name, count(*) AS n_rows FROM request
UNION ALL
SELECT 'agent_alien' AS table_name, count(*) AS n_rows FROM agent_alien
UNION ALL
SELECT 'tracking_report' AS table_name, count(*) AS n_rows FROM tracking_report
UNION ALL
SELECT 'warning' AS table_name, count(*) AS n_rows FROM warning
