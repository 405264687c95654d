-- alien_dossier: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT a.id AS alien_info_id, u.username, u.user_photo, a.departure_date, a.first_name,
       a.second_name, a.age, a.city, a.country, p.name AS profession_name
FROM alien_info a
JOIN app_user u ON u.id = a.user_id
JOIN profession p ON p.id = a.profession_id
WHERE a.alien_status_id = 2 AND a.first_name IS NOT NULL AND a.city IS NOT NULL AND a.country IS NOT NULL
