-- audit_all_rules: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT DISTINCT * FROM (
SELECT * FROM (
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
) AS check_not_null
UNION ALL
SELECT * FROM (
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
) AS check_length
UNION ALL
SELECT * FROM (
SELECT 'check_range' AS rule, 'alien_info' AS table_name, id AS row_id, 'age' AS column_name
FROM alien_info WHERE age < 0
UNION ALL
SELECT DISTINCT 'check_range', 'tracking_report', id, 'behavior'
FROM tracking_report WHERE behavior < 0 OR behavior > 10
) AS check_range
UNION ALL
SELECT * FROM (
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
) AS check_unique
UNION ALL
SELECT * FROM (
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
) AS check_foreign_keys
UNION ALL
SELECT * FROM (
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
) AS check_request_roles
UNION ALL
SELECT * FROM (
SELECT 'check_agent_role' AS rule, 'agent_info' AS table_name, g.id AS row_id, 'user_id' AS column_name
FROM agent_info g
WHERE NOT EXISTS (SELECT 1 FROM user_roles r WHERE r.user_id = g.user_id AND r.role_id = 1)
) AS check_agent_role
UNION ALL
SELECT * FROM (
SELECT 'check_alien_role' AS rule, 'alien_info' AS table_name, a.id AS row_id, 'user_id' AS column_name
FROM alien_info a
WHERE NOT EXISTS (SELECT 1 FROM user_roles r WHERE r.user_id = a.user_id AND r.role_id = 2)
UNION ALL
SELECT 'check_alien_role', 'alien_form', f.id, 'user_id'
FROM alien_form f
WHERE NOT EXISTS (SELECT 1 FROM user_roles r WHERE r.user_id = f.user_id AND r.role_id = 2)
) AS check_alien_role
UNION ALL
SELECT * FROM (
SELECT 'check_assignment_dates' AS rule, 'agent_alien' AS table_name, id AS row_id, 'end_date' AS column_name
FROM agent_alien WHERE end_date IS NOT NULL AND start_date > end_date
) AS check_assignment_dates
UNION ALL
SELECT * FROM (
SELECT DISTINCT 'check_report_period' AS rule, 'tracking_report' AS table_name, t.id AS row_id,
       'report_date' AS column_name
FROM tracking_report t JOIN agent_alien aa ON aa.id = t.agent_alien_id
WHERE t.report_date < aa.start_date OR (aa.end_date IS NOT NULL AND t.report_date > aa.end_date)
) AS check_report_period
UNION ALL
SELECT * FROM (
SELECT 'check_one_pending_visit' AS rule, 'request' AS table_name, r.id AS row_id, 'creator_id' AS column_name
FROM request r
WHERE r.type_id = 1 AND r.status_id = 1 AND r.creator_id IS NOT NULL
  AND r.id > (SELECT min(x.id) FROM request x WHERE x.type_id = 1 AND x.status_id = 1 AND x.creator_id = r.creator_id)
) AS check_one_pending_visit
UNION ALL
SELECT * FROM (
SELECT 'check_living_nicknames' AS rule, 'agent_info' AS table_name, g.id AS row_id, 'nickname' AS column_name
FROM agent_info g
WHERE g.is_alive AND EXISTS (
    SELECT 1 FROM agent_info h WHERE h.is_alive AND h.nickname = g.nickname AND h.id <> g.id)
) AS check_living_nicknames
UNION ALL
SELECT * FROM (
SELECT 'check_watcher_alive' AS rule, 'agent_alien' AS table_name, aa.id AS row_id, 'agent_info_id' AS column_name
FROM agent_alien aa
WHERE aa.agent_info_id IN (SELECT id FROM agent_info WHERE NOT is_alive)
) AS check_watcher_alive
UNION ALL
SELECT * FROM (
WITH dead AS (
    SELECT user_id FROM agent_info WHERE user_id IS NOT NULL GROUP BY user_id HAVING NOT bool_or(coalesce(is_alive, false))
)
SELECT 'check_parties_alive' AS rule, 'request' AS table_name, id AS row_id, 'creator_id' AS column_name
FROM request WHERE creator_id IN (SELECT user_id FROM dead)
UNION ALL
SELECT 'check_parties_alive', 'request', id, 'executor_id'
FROM request WHERE executor_id IN (SELECT user_id FROM dead)
) AS check_parties_alive
UNION ALL
SELECT * FROM (
SELECT DISTINCT 'check_type_against_status' AS rule, 'request' AS table_name, r.id AS row_id,
       'type_id' AS column_name
FROM request r
JOIN alien_form f ON f.id = r.alien_form_id
JOIN alien_info a ON a.user_id = f.user_id
WHERE r.status_id = 1
  AND ((r.type_id = 1 AND a.alien_status_id <> 1) OR (r.type_id BETWEEN 2 AND 4 AND a.alien_status_id <> 2))
) AS check_type_against_status
UNION ALL
SELECT * FROM (
SELECT 'check_form_owner' AS rule, 'request' AS table_name, r.id AS row_id, 'creator_id' AS column_name
FROM request r JOIN alien_form f ON f.id = r.alien_form_id
WHERE r.type_id = 1 AND r.creator_id IS NOT NULL AND r.creator_id <> f.user_id
) AS check_form_owner
) v
