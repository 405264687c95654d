-- Agent records sized from the snapshot's AGENT accounts: agent k gets the k-th name of
-- A..Z, AA.. (bijective base 26), once living and once dead.
WITH n AS (
    SELECT count(DISTINCT user_id) AS agents
    FROM user_roles
    WHERE role_id = 1 AND user_id IN (SELECT id FROM app_user)
),
sized AS (
    SELECT g.k, len(list_filter(range(1, 14), lambda j: (CAST(pow(26, j) AS BIGINT) - 1) // 25 <= g.k)) AS m
    FROM n, generate_series(1, n.agents) AS g(k)
),
named AS (
    SELECT k,
           array_to_string(list_transform(range(m - 1, -1, -1),
               lambda i: chr(CAST(65 + ((k - (CAST(pow(26, m) AS BIGINT) - 1) // 25) // CAST(pow(26, i) AS BIGINT)) % 26 AS INTEGER))), '') AS nickname
    FROM sized
)
SELECT named.k, a.is_alive, named.nickname
FROM named, (VALUES (true), (false)) AS a(is_alive)
