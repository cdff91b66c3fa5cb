-- uses: merge_new_sessions
SELECT site, timezone(timezone, connection_time)::DATE AS local_date,
       CASE WHEN bool_and(is_new) THEN 'inserted' ELSE 'updated' END AS outcome,
       count(*) FILTER (is_new) AS new_sessions, isodow(local_date) > 5 AS is_weekend,
       count(*) AS sessions, count(DISTINCT user_id) AS identified_users,
       sum(kwh_delivered) AS energy_kwh,
       avg(epoch(disconnect_time) - epoch(connection_time)) / 3600 AS avg_connected_hours,
       avg(idle_seconds) / 3600 AS avg_idle_hours,
       count(*) FILTER (kwh_requested > 0 AND kwh_delivered / kwh_requested >= 0.95)
           / nullif(count(kwh_requested), 0) AS share_requests_met,
       avg((idle_seconds > 7200)::INT) AS share_overstayed
FROM (SELECT * EXCLUDE (outcome), outcome = 'inserted' AS is_new,
             coalesce(epoch(disconnect_time) - epoch(done_charging_time), 0) AS idle_seconds
      FROM merge_new_sessions)
GROUP BY site, local_date
HAVING new_sessions > 0
