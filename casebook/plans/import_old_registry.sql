-- Visitor records of the dump with the identity and the place they refer to.
SELECT v.id, v.user_id, v.alien_status_id, v.departure_date, p.first_name, p.second_name, p.age, p.profession_id, l.city, l.country
FROM old_registry v
LEFT JOIN old_registry p ON p.table_name = 'alien_personality' AND p.id = v.personality_id
LEFT JOIN old_registry l ON l.table_name = 'location' AND l.id = p.location_id
WHERE v.table_name = 'alien_info'
