-- professions_for_skills: what the job returns, stated in DuckDB SQL over the snapshot's tables.
WITH form_items AS (
    SELECT id AS form_id, trim(unnest(string_split(coalesce(skills, ''), ',')), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS name
    FROM alien_form
),
form_links AS (
    SELECT DISTINCT i.form_id, s.id AS skill_id
    FROM form_items i JOIN skill s ON s.name = i.name
    WHERE i.name <> ''
),
requirements AS (
    SELECT DISTINCT p.id AS profession_id, s.id AS skill_id
    FROM (SELECT id, unnest(required_skill_ids) AS skill_id FROM profession) p
    JOIN skill s ON s.id = p.skill_id
),
req_counts AS (SELECT profession_id, count(*) AS n_skills FROM requirements GROUP BY profession_id),
held AS (
    SELECT l.form_id AS set_id, q.profession_id, count(*) AS n_held
    FROM form_links l JOIN requirements q ON q.skill_id = l.skill_id
    GROUP BY l.form_id, q.profession_id
)
SELECT h.set_id, h.profession_id, c.n_skills,
       row_number() OVER (PARTITION BY h.set_id ORDER BY c.n_skills DESC, h.profession_id) AS rank
FROM held h JOIN req_counts c ON c.profession_id = h.profession_id
WHERE h.n_held = c.n_skills
