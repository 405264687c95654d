-- check_type_against_status: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT DISTINCT 'check_type_against_status' AS rule, 'request' AS table_name, r.id AS row_id,
       'type_id' AS column_name
FROM request r
JOIN alien_form f ON f.id = r.alien_form_id
JOIN alien_info a ON a.user_id = f.user_id
WHERE r.status_id = 1
  AND ((r.type_id = 1 AND a.alien_status_id <> 1) OR (r.type_id BETWEEN 2 AND 4 AND a.alien_status_id <> 2))
