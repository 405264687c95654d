-- load_registry_summary: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT 'planet' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(*) FILTER (WHERE false) AS n_null_refs
FROM planet
UNION ALL
SELECT 'skill' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(*) FILTER (WHERE false) AS n_null_refs
FROM skill
UNION ALL
SELECT 'profession' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(*) FILTER (WHERE false) AS n_null_refs
FROM profession
UNION ALL
SELECT 'app_user' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(*) FILTER (WHERE false) AS n_null_refs
FROM app_user
UNION ALL
SELECT 'user_roles' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(*) FILTER (WHERE user_id IS NULL OR role_id IS NULL) AS n_null_refs
FROM user_roles
UNION ALL
SELECT 'agent_info' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(*) FILTER (WHERE user_id IS NULL) AS n_null_refs
FROM agent_info
UNION ALL
SELECT 'alien_form' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(*) FILTER (WHERE user_id IS NULL OR planet_id IS NULL) AS n_null_refs
FROM alien_form
UNION ALL
SELECT 'alien_info' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(*) FILTER (WHERE user_id IS NULL OR alien_status_id IS NULL OR profession_id IS NULL) AS n_null_refs
FROM alien_info
UNION ALL
SELECT 'request' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(*) FILTER (WHERE creator_id IS NULL OR executor_id IS NULL OR type_id IS NULL OR status_id IS NULL OR alien_form_id IS NULL) AS n_null_refs
FROM request
UNION ALL
SELECT 'agent_alien' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(*) FILTER (WHERE alien_info_id IS NULL OR agent_info_id IS NULL) AS n_null_refs
FROM agent_alien
UNION ALL
SELECT 'tracking_report' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(*) FILTER (WHERE agent_alien_id IS NULL) AS n_null_refs
FROM tracking_report
UNION ALL
SELECT 'warning' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(*) FILTER (WHERE alien_id IS NULL) AS n_null_refs
FROM warning
