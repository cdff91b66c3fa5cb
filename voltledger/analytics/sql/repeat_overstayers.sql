-- uses: stays
WITH numbered AS (
    SELECT *, departure - charged > 7200 AS overstayed, count(*) OVER (PARTITION BY user_id) AS total,
           row_number() OVER (PARTITION BY user_id ORDER BY arrival, session_id) AS number,
           number - row_number() OVER (PARTITION BY user_id, overstayed ORDER BY arrival,
               session_id) AS run
    FROM stays WHERE user_id IS NOT NULL
)
SELECT arg_min(session_id, number) AS first_session_id, user_id, min(connection_time) AS started_at,
       max(connection_time) AS last_connected_at, count(*) AS sessions,
       sum(departure - charged) / 3600 AS idle_hours, bool_or(number = total) AS ongoing
FROM numbered
WHERE overstayed
GROUP BY user_id, run
HAVING count(*) >= 3
