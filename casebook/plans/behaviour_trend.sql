-- Per visitor and month with valid reports: mean score, the previous reported month's
-- mean, the change, and whether it fell by 2 or more.
WITH reports AS (
    SELECT DISTINCT id, agent_alien_id, report_date, behavior FROM tracking_report
),
monthly AS (
    SELECT a.alien_info_id, CAST(date_trunc('month', r.report_date) AS DATE) AS month,
           CAST(sum(r.behavior) AS DOUBLE) / count(*) AS avg_behavior
    FROM reports r JOIN agent_alien a ON a.id = r.agent_alien_id
    WHERE r.behavior BETWEEN 0 AND 10
    GROUP BY 1, 2
),
lagged AS (
    SELECT *, lag(avg_behavior) OVER (PARTITION BY alien_info_id ORDER BY month) AS prev_avg_behavior
    FROM monthly
)
SELECT alien_info_id, month, avg_behavior, prev_avg_behavior,
       avg_behavior - prev_avg_behavior AS change,
       coalesce(avg_behavior - prev_avg_behavior <= -2.0, false) AS deteriorated
FROM lagged
