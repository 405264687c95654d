-- Declared skills sized from the snapshot: form i declares skills 1..(i mod n_skills) + 1.
WITH n AS (
    SELECT (SELECT count(*) FROM alien_form) AS n_forms, (SELECT count(*) FROM skill) AS n_skills
)
SELECT f.i AS form_i, s.j AS skill_j
FROM n, generate_series(1, n.n_forms) AS f(i), generate_series(1, f.i % n.n_skills + 1) AS s(j)
