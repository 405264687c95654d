-- set_departure_dates: what the job returns, stated in DuckDB SQL over the snapshot's tables.
WITH latest AS (
    SELECT user_id, arg_max(id, id) AS form_id, arg_max(stay_time, id) AS stay_time FROM alien_form GROUP BY user_id
)
SELECT a.id AS alien_info_id, a.user_id, l.form_id AS alien_form_id,
       CAST(DATE '2024-06-15' + l.stay_time AS DATE) AS departure_date
FROM alien_info a LEFT JOIN latest l ON l.user_id = a.user_id
WHERE a.alien_status_id = 2 AND a.departure_date IS NULL
