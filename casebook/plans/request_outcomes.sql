-- Per request type and month filed (NULL when undated): requests and their outcomes.
SELECT CASE type_id WHEN 1 THEN 'VISIT' WHEN 2 THEN 'WARNING' WHEN 3 THEN 'NEUTRALIZATION' WHEN 4 THEN 'DEPORTATION' END AS request_type,
       CAST(date_trunc('month', CAST(create_date AS DATE)) AS DATE) AS month,
       count(*) AS n_requests,
       count(*) FILTER (WHERE status_id = 1) AS n_pending,
       count(*) FILTER (WHERE status_id = 2) AS n_approved,
       count(*) FILTER (WHERE status_id = 3) AS n_rejected,
       count(*) FILTER (WHERE status_id IS NULL) AS n_no_status
FROM request
GROUP BY type_id, month
