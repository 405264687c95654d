-- resolve_assignments: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT agent_info_id, alien_info_id, min(id) AS agent_alien_id,
       min(id) FILTER (WHERE start_date <= DATE '2024-06-15' AND (end_date IS NULL OR DATE '2024-06-15' <= end_date)) AS covering_id
FROM agent_alien
GROUP BY agent_info_id, alien_info_id
