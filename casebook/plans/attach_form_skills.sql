-- attach_form_skills: what the job returns, stated in DuckDB SQL over the snapshot's tables.
WITH form_items AS (
    SELECT id AS form_id, trim(unnest(string_split(coalesce(skills, ''), ',')), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS name
    FROM alien_form
),
form_links AS (
    SELECT DISTINCT i.form_id, s.id AS skill_id
    FROM form_items i JOIN skill s ON s.name = i.name
    WHERE i.name <> ''
)
SELECT form_id AS alien_form_id, skill_id FROM form_links
