-- monthly_behaviour: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT aa.alien_info_id, CAST(date_trunc('month', t.report_date) AS DATE) AS month,
       count(*) AS n_reports, count(DISTINCT aa.agent_info_id) AS n_agents,
       avg(t.behavior) AS avg_behavior, min(t.behavior) AS min_behavior, max(t.behavior) AS max_behavior
FROM (SELECT DISTINCT * FROM tracking_report) t JOIN agent_alien aa ON aa.id = t.agent_alien_id
WHERE t.behavior BETWEEN 0 AND 10
GROUP BY 1, 2
