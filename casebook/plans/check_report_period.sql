-- check_report_period: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT DISTINCT 'check_report_period' AS rule, 'tracking_report' AS table_name, t.id AS row_id,
       'report_date' AS column_name
FROM tracking_report t JOIN agent_alien aa ON aa.id = t.agent_alien_id
WHERE t.report_date < aa.start_date OR (aa.end_date IS NOT NULL AND t.report_date > aa.end_date)
