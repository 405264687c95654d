-- check_form_owner: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT 'check_form_owner' AS rule, 'request' AS table_name, r.id AS row_id, 'creator_id' AS column_name
FROM request r JOIN alien_form f ON f.id = r.alien_form_id
WHERE r.type_id = 1 AND r.creator_id IS NOT NULL AND r.creator_id <> f.user_id
