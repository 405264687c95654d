-- profession_demand: what the job returns, stated in DuckDB SQL over the snapshot's tables.
WITH form_items AS (
    SELECT id AS form_id, trim(unnest(string_split(coalesce(skills, ''), ',')), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS name
    FROM alien_form
),
form_links AS (
    SELECT DISTINCT i.form_id, s.id AS skill_id
    FROM form_items i JOIN skill s ON s.name = i.name
    WHERE i.name <> ''
),
user_skill AS (SELECT DISTINCT f.user_id, l.skill_id FROM form_links l JOIN alien_form f ON f.id = l.form_id),
requirements AS (
    SELECT DISTINCT p.id AS profession_id, s.id AS skill_id
    FROM (SELECT id, unnest(required_skill_ids) AS skill_id FROM profession) p
    JOIN skill s ON s.id = p.skill_id
),
req_counts AS (SELECT profession_id, count(*) AS n_skills FROM requirements GROUP BY profession_id),
held AS (
    SELECT u.user_id, q.profession_id, count(*) AS n_held
    FROM user_skill u JOIN requirements q ON q.skill_id = u.skill_id
    GROUP BY u.user_id, q.profession_id
),
matches AS (
    SELECT h.user_id, h.profession_id,
           row_number() OVER (PARTITION BY h.user_id ORDER BY c.n_skills DESC, h.profession_id) AS rank
    FROM held h JOIN req_counts c ON c.profession_id = h.profession_id
    WHERE h.n_held = c.n_skills
)
SELECT c.profession_id, p.name,
       (SELECT count(*) FROM matches m WHERE m.profession_id = c.profession_id) AS n_qualified,
       (SELECT count(*) FROM matches m WHERE m.profession_id = c.profession_id AND m.rank = 1) AS n_top
FROM req_counts c JOIN profession p ON p.id = c.profession_id
