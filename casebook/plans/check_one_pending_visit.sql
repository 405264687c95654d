-- check_one_pending_visit: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT 'check_one_pending_visit' AS rule, 'request' AS table_name, r.id AS row_id, 'creator_id' AS column_name
FROM request r
WHERE r.type_id = 1 AND r.status_id = 1 AND r.creator_id IS NOT NULL
  AND r.id > (SELECT min(x.id) FROM request x WHERE x.type_id = 1 AND x.status_id = 1 AND x.creator_id = r.creator_id)
