-- The log's columns, with each session's own cursor and its number from the newest of its site.
-- uses: session_facts
SELECT site, row_number() OVER (PARTITION BY site ORDER BY connected_at_utc DESC, session_id DESC)
       AS number,
       translate(base64(encode(strftime(timezone('UTC', connected_at_utc),
           '%Y-%m-%dT%H:%M:%S+00:00|') || session_id)),
                 '+/', '-_') AS own_cursor,
       session_id, station_id, user_id, connected_at_utc, connected_at_local, disconnected_at_utc,
       connected_hours, charging_hours, idle_hours, kwh_delivered, kwh_requested, request_met, overstayed
FROM session_facts
