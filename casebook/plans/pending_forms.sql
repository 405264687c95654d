-- pending_forms: what the job returns, stated in DuckDB SQL over the snapshot's tables.
WITH form_items AS (
    SELECT id AS form_id, trim(unnest(string_split(coalesce(skills, ''), ',')), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS name
    FROM alien_form
),
form_names AS (
    SELECT i.form_id, list_sort(list(DISTINCT i.name)) AS skills
    FROM form_items i
    WHERE i.name <> '' AND i.name IN (SELECT name FROM skill WHERE name IS NOT NULL)
    GROUP BY i.form_id
),
candidates AS (
    SELECT f.*, p.name AS planet_name, row_number() OVER (PARTITION BY f.user_id ORDER BY f.id) AS rn
    FROM alien_form f JOIN planet p ON p.id = f.planet_id
    WHERE f.id IN (SELECT alien_form_id FROM request WHERE status_id = 1)
)
SELECT c.user_id, c.id AS alien_form_id, c.planet_name, c.visit_purpose, c.stay_time, c.comment,
       coalesce(n.skills, []::VARCHAR[]) AS skills
FROM candidates c LEFT JOIN form_names n ON n.form_id = c.id
WHERE c.rn = 1
