-- The first 1000 names of A..Z, AA.. (bijective base 26) not held by a living agent
-- record; they lie among the first (distinct living names + 1000) names of the sequence.
WITH taken AS (
    SELECT DISTINCT nickname FROM agent_info WHERE is_alive
),
sized AS (
    SELECT g.k, len(list_filter(range(1, 14), lambda j: (CAST(pow(26, j) AS BIGINT) - 1) // 25 <= g.k)) AS m
    FROM generate_series(1, (SELECT count(*) FROM taken) + 1000) AS g(k)
),
named AS (
    SELECT k,
           array_to_string(list_transform(range(m - 1, -1, -1),
               lambda i: chr(CAST(65 + ((k - (CAST(pow(26, m) AS BIGINT) - 1) // 25) // CAST(pow(26, i) AS BIGINT)) % 26 AS INTEGER))), '') AS nickname
    FROM sized
),
ranked AS (
    SELECT row_number() OVER (ORDER BY k) AS rank, nickname
    FROM named
    WHERE nickname NOT IN (SELECT nickname FROM taken)
)
SELECT CAST(rank AS BIGINT) AS rank, nickname FROM ranked WHERE rank <= 1000
