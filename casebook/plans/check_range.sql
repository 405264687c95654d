-- check_range: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT 'check_range' AS rule, 'alien_info' AS table_name, id AS row_id, 'age' AS column_name
FROM alien_info WHERE age < 0
UNION ALL
SELECT DISTINCT 'check_range', 'tracking_report', id, 'behavior'
FROM tracking_report WHERE behavior < 0 OR behavior > 10
