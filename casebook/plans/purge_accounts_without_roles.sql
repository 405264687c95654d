-- purge_accounts_without_roles: what the job returns, stated in DuckDB SQL over the snapshot's tables.
WITH gone_user AS (
    SELECT id FROM app_user WHERE id NOT IN (SELECT user_id FROM user_roles WHERE user_id IS NOT NULL)
),
gone_form AS (SELECT id FROM alien_form WHERE user_id IN (SELECT id FROM gone_user)),
gone_alien AS (SELECT id FROM alien_info WHERE user_id IN (SELECT id FROM gone_user)),
gone_agent AS (SELECT id FROM agent_info WHERE user_id IN (SELECT id FROM gone_user)),
gone_request AS (SELECT id FROM request WHERE alien_form_id IN (SELECT id FROM gone_form)),
gone_assignment AS (
    SELECT id FROM agent_alien
    WHERE alien_info_id IN (SELECT id FROM gone_alien) OR agent_info_id IN (SELECT id FROM gone_agent)
)
SELECT 'app_user' AS table_name, id AS row_id, 'deleted' AS action FROM gone_user
UNION ALL SELECT DISTINCT 'user_roles', id, 'deleted' FROM user_roles WHERE user_id IN (SELECT id FROM gone_user)
UNION ALL SELECT 'alien_form', id, 'deleted' FROM gone_form
UNION ALL SELECT 'alien_info', id, 'deleted' FROM gone_alien
UNION ALL SELECT 'agent_info', id, 'deleted' FROM gone_agent
UNION ALL SELECT 'request', id, 'deleted' FROM gone_request
UNION ALL SELECT DISTINCT 'warning', id, 'deleted' FROM warning WHERE alien_id IN (SELECT id FROM gone_alien)
UNION ALL SELECT 'agent_alien', id, 'deleted' FROM gone_assignment
UNION ALL SELECT DISTINCT 'tracking_report', id, 'deleted' FROM tracking_report
    WHERE agent_alien_id IN (SELECT id FROM gone_assignment)
UNION ALL SELECT DISTINCT 'request', id, 'nulled' FROM request
    WHERE id NOT IN (SELECT id FROM gone_request)
      AND (creator_id IN (SELECT id FROM gone_user) OR executor_id IN (SELECT id FROM gone_user))
