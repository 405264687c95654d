-- form_skills: what the job returns, stated in DuckDB SQL over the snapshot's tables.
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
SELECT f.id AS alien_form_id, coalesce(n.skills, []::VARCHAR[]) AS skills
FROM alien_form f LEFT JOIN form_names n ON n.form_id = f.id
