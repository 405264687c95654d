-- check_foreign_keys: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT 'check_foreign_keys' AS rule, '' AS table_name, 0 AS row_id, '' AS column_name WHERE false
UNION ALL
SELECT DISTINCT 'check_foreign_keys', 'user_roles', c.id, 'user_id'
FROM user_roles c WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT id FROM app_user WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'check_foreign_keys', 'agent_info', c.id, 'user_id'
FROM agent_info c WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT id FROM app_user WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'check_foreign_keys', 'alien_form', c.id, 'user_id'
FROM alien_form c WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT id FROM app_user WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'check_foreign_keys', 'alien_info', c.id, 'user_id'
FROM alien_info c WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT id FROM app_user WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'check_foreign_keys', 'request', c.id, 'creator_id'
FROM request c WHERE c.creator_id IS NOT NULL AND c.creator_id NOT IN (SELECT id FROM app_user WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'check_foreign_keys', 'request', c.id, 'executor_id'
FROM request c WHERE c.executor_id IS NOT NULL AND c.executor_id NOT IN (SELECT id FROM app_user WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'check_foreign_keys', 'alien_form', c.id, 'planet_id'
FROM alien_form c WHERE c.planet_id IS NOT NULL AND c.planet_id NOT IN (SELECT id FROM planet WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'check_foreign_keys', 'alien_info', c.id, 'profession_id'
FROM alien_info c WHERE c.profession_id IS NOT NULL AND c.profession_id NOT IN (SELECT id FROM profession WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'check_foreign_keys', 'request', c.id, 'alien_form_id'
FROM request c WHERE c.alien_form_id IS NOT NULL AND c.alien_form_id NOT IN (SELECT id FROM alien_form WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'check_foreign_keys', 'warning', c.id, 'alien_id'
FROM warning c WHERE c.alien_id IS NOT NULL AND c.alien_id NOT IN (SELECT id FROM alien_info WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'check_foreign_keys', 'agent_alien', c.id, 'alien_info_id'
FROM agent_alien c WHERE c.alien_info_id IS NOT NULL AND c.alien_info_id NOT IN (SELECT id FROM alien_info WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'check_foreign_keys', 'agent_alien', c.id, 'agent_info_id'
FROM agent_alien c WHERE c.agent_info_id IS NOT NULL AND c.agent_info_id NOT IN (SELECT id FROM agent_info WHERE id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'check_foreign_keys', 'tracking_report', c.id, 'agent_alien_id'
FROM tracking_report c WHERE c.agent_alien_id IS NOT NULL AND c.agent_alien_id NOT IN (SELECT id FROM agent_alien WHERE id IS NOT NULL)
UNION ALL
SELECT 'check_foreign_keys', 'user_roles', id, 'role_id'
FROM user_roles WHERE role_id IS NOT NULL AND role_id NOT IN (1, 2)
UNION ALL
SELECT 'check_foreign_keys', 'request', id, 'type_id'
FROM request WHERE type_id IS NOT NULL AND type_id NOT IN (1, 2, 3, 4)
UNION ALL
SELECT 'check_foreign_keys', 'request', id, 'status_id'
FROM request WHERE status_id IS NOT NULL AND status_id NOT IN (1, 2, 3)
UNION ALL
SELECT 'check_foreign_keys', 'alien_info', id, 'alien_status_id'
FROM alien_info WHERE alien_status_id IS NOT NULL AND alien_status_id NOT IN (1, 2, 3, 4)
UNION ALL
SELECT DISTINCT 'check_foreign_keys', 'profession', p.id, 'required_skill_ids'
FROM (SELECT id, unnest(required_skill_ids) AS s FROM profession) p WHERE p.s IS NOT NULL AND p.s NOT IN (SELECT id FROM skill)
