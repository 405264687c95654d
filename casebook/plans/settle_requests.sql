-- Visitor records that approved decisions acted on, each column as the last approval left it.
WITH valid AS (
    SELECT d.*, r.type_id, f.user_id
    FROM decision d
    JOIN request r ON r.id = d.request_id AND r.status_id = 1
    LEFT JOIN alien_form f ON f.id = r.alien_form_id
    WHERE d.status_id IN (2, 3)
      AND d.executor_id IN (SELECT user_id FROM user_roles WHERE role_id = 1)
      AND (d.status_id = 3 OR r.type_id <> 1 OR (d.first_name IS NOT NULL AND d.age >= 0))
),
applied AS (
    SELECT v.*, (SELECT min(p.id) FROM profession p WHERE p.name = v.profession) AS profession_id
    FROM valid v
    QUALIFY row_number() OVER (PARTITION BY v.request_id ORDER BY v.id) = 1
),
acts AS (
    SELECT a.*, i.id AS alien_info_id FROM applied a JOIN alien_info i ON i.user_id = a.user_id WHERE a.status_id = 2
),
visits AS (
    SELECT * FROM acts WHERE type_id = 1 QUALIFY row_number() OVER (PARTITION BY alien_info_id ORDER BY id DESC) = 1
),
statuses AS (
    SELECT *, CASE type_id WHEN 3 THEN 4 ELSE 3 END AS new_status FROM acts WHERE type_id IN (3, 4)
    QUALIFY row_number() OVER (PARTITION BY alien_info_id ORDER BY id DESC) = 1
),
departures AS (
    SELECT * FROM acts WHERE type_id = 4 QUALIFY row_number() OVER (PARTITION BY alien_info_id ORDER BY id DESC) = 1
)
SELECT
    i.id AS alien_info_id,
    coalesce(s.new_status, i.alien_status_id) AS alien_status_id,
    CASE WHEN d.id IS NULL THEN i.departure_date ELSE d.decided_on END AS departure_date,
    CASE WHEN v.id IS NULL THEN i.first_name ELSE v.first_name END AS first_name,
    CASE WHEN v.id IS NULL THEN i.second_name ELSE v.second_name END AS second_name,
    CASE WHEN v.id IS NULL THEN i.age ELSE v.age END AS age,
    CASE WHEN v.id IS NULL THEN i.profession_id ELSE v.profession_id END AS profession_id,
    CASE WHEN v.id IS NULL THEN i.city ELSE v.city END AS city,
    CASE WHEN v.id IS NULL THEN i.country ELSE v.country END AS country,
    (SELECT count(*) FROM acts w WHERE w.alien_info_id = i.id AND w.type_id = 2) AS n_warnings
FROM alien_info i
LEFT JOIN visits v ON v.alien_info_id = i.id
LEFT JOIN statuses s ON s.alien_info_id = i.id
LEFT JOIN departures d ON d.alien_info_id = i.id
WHERE i.id IN (SELECT alien_info_id FROM acts)
