-- visitor_case_summary: what the job returns, stated in DuckDB SQL over the snapshot's tables.
WITH sanctions AS (
    SELECT f.user_id,
           count(*) FILTER (WHERE r.status_id = 1) AS p, count(*) FILTER (WHERE r.status_id = 2) AS a,
           count(*) FILTER (WHERE r.status_id = 3) AS j
    FROM request r JOIN alien_form f ON f.id = r.alien_form_id
    WHERE r.type_id BETWEEN 2 AND 4 GROUP BY f.user_id
),
watch AS (
    SELECT aa.alien_info_id, count(DISTINCT aa.agent_info_id) AS n_agents, count(DISTINCT t.id) AS n_reports,
           max(t.report_date) AS last_report_date
    FROM agent_alien aa LEFT JOIN tracking_report t ON t.agent_alien_id = aa.id
    GROUP BY aa.alien_info_id
)
SELECT a.id AS alien_info_id,
       (SELECT count(*) FROM warning w WHERE w.alien_id = a.id) AS n_warnings,
       coalesce(s.p, 0) AS n_sanctions_pending, coalesce(s.a, 0) AS n_sanctions_approved,
       coalesce(s.j, 0) AS n_sanctions_rejected, coalesce(w.n_agents, 0) AS n_agents,
       coalesce(w.n_reports, 0) AS n_reports, w.last_report_date
FROM alien_info a LEFT JOIN sanctions s ON s.user_id = a.user_id LEFT JOIN watch w ON w.alien_info_id = a.id
