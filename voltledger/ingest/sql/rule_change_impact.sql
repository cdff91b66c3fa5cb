-- The present limits against 22 kW and 96 hours.
-- uses: flatten_sessions, kept_lines
WITH proposed AS (
    SELECT *, (epoch(disconnect_time) - epoch(connection_time)) / 3600 AS hours
    FROM flatten_sessions
    WHERE hours > 0 AND hours <= 96 AND kwh_delivered >= 0 AND kwh_delivered / hours <= 22 + 1e-12
      AND coalesce(done_charging_time BETWEEN connection_time AND disconnect_time, true)
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY site, file_name, line_no) = 1
)
SELECT session_id,
       CASE WHEN o.site IS NULL THEN 'added' WHEN n.site IS NULL THEN 'dropped'
           ELSE 'replaced' END AS effect,
       o.site || '/' || o.file_name || ':' || o.line_no AS old_source,
       n.site || '/' || n.file_name || ':' || n.line_no AS new_source,
       o.kwh_delivered AS old_kwh, n.kwh_delivered AS new_kwh
FROM kept_lines o FULL JOIN proposed n USING (session_id)
WHERE old_source IS DISTINCT FROM new_source
