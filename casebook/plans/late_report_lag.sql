-- late_report_lag: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT aa.agent_info_id, CAST(date_trunc('month', t.report_date) AS DATE) AS month,
       count(*) AS n_reports,
       count(*) FILTER (WHERE CAST(t.filed_at AS DATE) - t.report_date > 2) AS n_late,
       CAST(max(CAST(t.filed_at AS DATE) - t.report_date) AS INTEGER) AS max_delay_days
FROM (SELECT DISTINCT * FROM tracking_report) t JOIN agent_alien aa ON aa.id = t.agent_alien_id
GROUP BY 1, 2
