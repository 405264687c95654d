-- check_length: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT 'check_length' AS rule, 'app_user' AS table_name, id AS row_id, 'username' AS column_name
FROM app_user WHERE length(username) > 64
UNION ALL
SELECT 'check_length' AS rule, 'app_user' AS table_name, id AS row_id, 'passw_hash' AS column_name
FROM app_user WHERE length(passw_hash) > 64
UNION ALL
SELECT 'check_length' AS rule, 'planet' AS table_name, id AS row_id, 'name' AS column_name
FROM planet WHERE length(name) > 64
UNION ALL
SELECT 'check_length' AS rule, 'planet' AS table_name, id AS row_id, 'race' AS column_name
FROM planet WHERE length(race) > 64
UNION ALL
SELECT 'check_length' AS rule, 'skill' AS table_name, id AS row_id, 'name' AS column_name
FROM skill WHERE length(name) > 32
UNION ALL
SELECT 'check_length' AS rule, 'profession' AS table_name, id AS row_id, 'name' AS column_name
FROM profession WHERE length(name) > 64
UNION ALL
SELECT 'check_length' AS rule, 'alien_form' AS table_name, id AS row_id, 'visit_purpose' AS column_name
FROM alien_form WHERE length(visit_purpose) > 64
UNION ALL
SELECT 'check_length' AS rule, 'agent_info' AS table_name, id AS row_id, 'nickname' AS column_name
FROM agent_info WHERE length(nickname) > 64
UNION ALL
SELECT 'check_length' AS rule, 'alien_info' AS table_name, id AS row_id, 'first_name' AS column_name
FROM alien_info WHERE length(first_name) > 64
UNION ALL
SELECT 'check_length' AS rule, 'alien_info' AS table_name, id AS row_id, 'second_name' AS column_name
FROM alien_info WHERE length(second_name) > 64
UNION ALL
SELECT 'check_length' AS rule, 'alien_info' AS table_name, id AS row_id, 'city' AS column_name
FROM alien_info WHERE length(city) > 64
UNION ALL
SELECT 'check_length' AS rule, 'alien_info' AS table_name, id AS row_id, 'country' AS column_name
FROM alien_info WHERE length(country) > 64
UNION ALL
SELECT 'check_length' AS rule, 'warning' AS table_name, id AS row_id, 'name' AS column_name
FROM warning WHERE length(name) > 64
