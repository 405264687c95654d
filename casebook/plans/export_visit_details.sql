-- export_visit_details: what the job returns, stated in DuckDB SQL over the snapshot's tables.
WITH form_items AS (
    SELECT id AS form_id, trim(unnest(string_split(coalesce(skills, ''), ',')), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS name
    FROM alien_form
),
form_names AS (
    SELECT i.form_id, list_sort(list(DISTINCT i.name)) AS skills
    FROM form_items i
    WHERE i.name <> '' AND i.name IN (SELECT name FROM skill WHERE name IS NOT NULL)
    GROUP BY i.form_id
)
SELECT r.id AS request_id, r.creator_id, CAST(r.create_date AS DATE) AS date, f.id AS alien_form_id,
       p.name AS planet_name, f.visit_purpose, f.stay_time, coalesce(n.skills, []::VARCHAR[]) AS skills
FROM request r
JOIN alien_form f ON f.id = r.alien_form_id
JOIN planet p ON p.id = f.planet_id
JOIN app_user u ON u.id = r.creator_id
LEFT JOIN form_names n ON n.form_id = f.id
WHERE r.type_id = 1 AND r.status_id = 1
