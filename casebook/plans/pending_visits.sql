-- pending_visits: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT r.id AS request_id, r.creator_id, CAST(r.create_date AS DATE) AS date,
       'PENDING' AS status, 'VISIT' AS type, u.username, u.user_photo,
       row_number() OVER (ORDER BY r.id) AS rank
FROM request r JOIN app_user u ON u.id = r.creator_id
WHERE r.type_id = 1 AND r.status_id = 1
