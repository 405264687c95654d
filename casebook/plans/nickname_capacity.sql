-- nickname_capacity: what the job returns, stated in DuckDB SQL over the snapshot's tables.
SELECT CAST(nick_len AS INTEGER) AS nick_len, used, capacity,
       row_number() OVER (ORDER BY nick_len) AS rank
FROM (
    SELECT length(nickname) AS nick_len, count(*) AS used, CAST(pow(26, length(nickname)) AS BIGINT) AS capacity
    FROM agent_info WHERE is_alive GROUP BY length(nickname)
) t
WHERE used < capacity
