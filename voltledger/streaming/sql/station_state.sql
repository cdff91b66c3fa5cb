SELECT station_id, last(site ORDER BY connection_time, session_id) AS site,
       last(space_id ORDER BY connection_time, session_id) FILTER (space_id IS NOT NULL) AS space_id,
       last(session_id ORDER BY connection_time, session_id) AS last_session_id,
       max(connection_time) AS last_connected_at,
       last(disconnect_time ORDER BY connection_time, session_id) AS last_disconnected_at,
       min(connection_time) AS first_connected_at, count(*) AS sessions, sum(kwh_delivered) AS total_kwh
FROM stored_sessions
GROUP BY station_id
