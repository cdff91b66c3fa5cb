WITH changes AS (
    SELECT *, (site, space_id) IS DISTINCT FROM lag((site, space_id)) OVER station AS moved
    FROM stored_sessions WHERE space_id IS NOT NULL
    WINDOW station AS (PARTITION BY station_id ORDER BY connection_time, session_id)
)
SELECT station_id, version_no, site, space_id, min(connection_time) AS valid_from,
       lead(min(connection_time)) OVER (PARTITION BY station_id ORDER BY version_no) AS valid_to,
       valid_to IS NULL AS is_current, count(*) AS sessions
FROM (SELECT *, count(*) FILTER (moved) OVER (PARTITION BY station_id ORDER BY connection_time,
       session_id) AS version_no
      FROM changes)
GROUP BY station_id, version_no, site, space_id
