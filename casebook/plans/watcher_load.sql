-- Per agent record: assignments open on 2024-06-15, distinct visitors on them, and how many
-- of those are ON EARTH; zeros for agents with none.
WITH open_now AS (
    SELECT agent_info_id, alien_info_id
    FROM agent_alien
    WHERE start_date <= DATE '2024-06-15' AND (end_date IS NULL OR end_date >= DATE '2024-06-15')
),
per AS (
    SELECT o.agent_info_id,
           count(*) AS n_open,
           count(DISTINCT o.alien_info_id) AS n_visitors,
           count(DISTINCT CASE WHEN i.alien_status_id = 2 THEN o.alien_info_id END) AS n_on_earth
    FROM open_now o LEFT JOIN alien_info i ON i.id = o.alien_info_id
    GROUP BY o.agent_info_id
)
SELECT a.id AS agent_info_id, a.is_alive,
       CAST(coalesce(p.n_open, 0) AS BIGINT) AS n_open_assignments,
       CAST(coalesce(p.n_visitors, 0) AS BIGINT) AS n_visitors,
       CAST(coalesce(p.n_on_earth, 0) AS BIGINT) AS n_on_earth
FROM agent_info a LEFT JOIN per p ON p.agent_info_id = a.id
