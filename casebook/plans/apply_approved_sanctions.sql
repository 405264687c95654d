-- apply_approved_sanctions: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT r.id AS request_id, a.id AS alien_info_id,
       CASE r.type_id WHEN 2 THEN 'warning' WHEN 3 THEN 'neutralized' ELSE 'deported' END AS effect,
       CASE r.type_id WHEN 3 THEN 4 WHEN 4 THEN 3 END::BIGINT AS new_status,
       CASE WHEN r.type_id = 4 THEN DATE '2024-06-15' END AS departure_date
FROM request r
JOIN alien_form f ON f.id = r.alien_form_id
JOIN alien_info a ON a.user_id = f.user_id
WHERE r.type_id IN (2, 3, 4) AND r.status_id = 2
