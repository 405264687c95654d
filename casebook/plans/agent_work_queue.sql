-- agent_work_queue: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT CASE WHEN r.executor_id IS NULL THEN NULL ELSE r.executor_id END AS agent_user_id,
       r.id AS request_id, u.username AS creator,
       CASE r.type_id WHEN 1 THEN 'VISIT' WHEN 2 THEN 'WARNING' WHEN 3 THEN 'NEUTRALIZATION' WHEN 4 THEN 'DEPORTATION' END AS request_type,
       CASE r.status_id WHEN 1 THEN 'PENDING' WHEN 2 THEN 'APPROVED' WHEN 3 THEN 'REJECTED' END AS request_status,
       r.create_date, r.alien_form_id
FROM request r JOIN app_user u ON u.id = r.creator_id
WHERE r.type_id IN (1, 2, 3, 4) AND r.status_id IN (1, 2, 3)
