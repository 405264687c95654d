-- profession_requirements: what the job returns, stated in DuckDB SQL over the snapshot's tables.
WITH requirements AS (
    SELECT DISTINCT p.id AS profession_id, s.id AS skill_id
    FROM (SELECT id, unnest(required_skill_ids) AS skill_id FROM profession) p
    JOIN skill s ON s.id = p.skill_id
),
req_counts AS (SELECT profession_id, count(*) AS n_skills FROM requirements GROUP BY profession_id)
SELECT c.profession_id AS id, p.name, c.n_skills,
       row_number() OVER (ORDER BY c.n_skills DESC, c.profession_id) AS rank
FROM req_counts c JOIN profession p ON p.id = c.profession_id
