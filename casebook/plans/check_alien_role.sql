-- check_alien_role: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT 'check_alien_role' AS rule, 'alien_info' AS table_name, a.id AS row_id, 'user_id' AS column_name
FROM alien_info a
WHERE NOT EXISTS (SELECT 1 FROM user_roles r WHERE r.user_id = a.user_id AND r.role_id = 2)
UNION ALL
SELECT 'check_alien_role', 'alien_form', f.id, 'user_id'
FROM alien_form f
WHERE NOT EXISTS (SELECT 1 FROM user_roles r WHERE r.user_id = f.user_id AND r.role_id = 2)
