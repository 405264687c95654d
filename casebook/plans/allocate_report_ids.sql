-- allocate_report_ids: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT id AS report_id,
       (SELECT max(id) FROM tracking_report) + row_number() OVER (ORDER BY filed_at, id) AS new_id
FROM (SELECT DISTINCT id, filed_at FROM tracking_report) t
