-- check_assignment_dates: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT 'check_assignment_dates' AS rule, 'agent_alien' AS table_name, id AS row_id, 'end_date' AS column_name
FROM agent_alien WHERE end_date IS NOT NULL AND start_date > end_date
