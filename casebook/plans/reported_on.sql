-- reported_on: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT DISTINCT aa.agent_info_id, aa.alien_info_id
FROM agent_alien aa
WHERE EXISTS (SELECT 1 FROM tracking_report t WHERE t.agent_alien_id = aa.id AND t.report_date = DATE '2024-06-15')
