-- ingest_reports: what the job returns, stated in DuckDB SQL over the snapshot's tables.
WITH reports AS (SELECT DISTINCT * FROM tracking_report)
SELECT t.id AS report_id, t.agent_alien_id, t.report_date, t.behavior,
       reason IS NULL AS accepted, reason
FROM (
    SELECT t.*, CASE WHEN aa.id IS NULL THEN 'no assignment'
                     WHEN t.behavior IS NULL OR t.behavior < 0 OR t.behavior > 10 THEN 'score out of range'
                     WHEN t.report_date < aa.start_date OR (aa.end_date IS NOT NULL AND t.report_date > aa.end_date)
                     THEN 'outside assignment' END AS reason
    FROM reports t LEFT JOIN agent_alien aa ON aa.id = t.agent_alien_id
) t
