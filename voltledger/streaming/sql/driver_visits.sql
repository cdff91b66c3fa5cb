-- uses: stays
WITH marked AS (
    SELECT *, coalesce(arrival > 900 + max(departure) OVER (
               PARTITION BY site, user_id ORDER BY arrival, session_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM stays WHERE user_id IS NOT NULL
)
SELECT site, user_id, min(connection_time) AS visit_start, max(disconnect_time) AS visit_end,
       count(*) AS sessions, count(*) FILTER (kwh_delivered = 0) AS empty_sessions,
       sum(kwh_delivered) AS energy_kwh
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY site, user_id ORDER BY arrival,
       session_id) AS visit_no
      FROM marked)
GROUP BY site, user_id, visit_no
