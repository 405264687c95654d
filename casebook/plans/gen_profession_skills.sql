-- Required skills sized from the snapshot: profession i needs skills 1..(i mod n_skills).
WITH n AS (
    SELECT (SELECT count(*) FROM profession) AS n_professions, (SELECT count(*) FROM skill) AS n_skills
)
SELECT p.i AS profession_i, s.j AS skill_j
FROM n, generate_series(1, n.n_professions) AS p(i), generate_series(1, p.i % n.n_skills) AS s(j)
