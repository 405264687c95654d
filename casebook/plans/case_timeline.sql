-- All dated events of each visitor record, numbered by day, kind and id.
WITH events AS (
    SELECT i.id AS alien_info_id, CAST(r.create_date AS DATE) AS day, 1 AS rank, 'request' AS kind, r.id AS source_id,
        CASE r.type_id WHEN 1 THEN 'VISIT' WHEN 2 THEN 'WARNING' WHEN 3 THEN 'NEUTRALIZATION' WHEN 4 THEN 'DEPORTATION' END AS detail
    FROM request r JOIN alien_form f ON f.id = r.alien_form_id JOIN alien_info i ON i.user_id = f.user_id
    UNION ALL
    SELECT alien_id, warning_date, 2, 'warning', id, name FROM warning
    UNION ALL
    SELECT a.alien_info_id, a.start_date, 3, 'watch start', a.id, g.nickname
    FROM agent_alien a LEFT JOIN agent_info g ON g.id = a.agent_info_id
    UNION ALL
    SELECT a.alien_info_id, a.end_date, 4, 'watch end', a.id, g.nickname
    FROM agent_alien a LEFT JOIN agent_info g ON g.id = a.agent_info_id
    UNION ALL
    SELECT a.alien_info_id, t.report_date, 5, 'report', t.id, t.description
    FROM (SELECT DISTINCT * FROM tracking_report) t JOIN agent_alien a ON a.id = t.agent_alien_id
)
SELECT alien_info_id, row_number() OVER (PARTITION BY alien_info_id ORDER BY day, rank, source_id) AS seq, day, kind, source_id, detail
FROM events
WHERE day IS NOT NULL AND alien_info_id IN (SELECT id FROM alien_info)
