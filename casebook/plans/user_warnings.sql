-- user_warnings: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT a.user_id, w.id AS warning_id, w.name, w.description, w.warning_date
FROM warning w JOIN alien_info a ON a.id = w.alien_id
