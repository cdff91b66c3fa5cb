-- uses: resolved_requests, session_log
WITH matches AS (
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY number) AS place,
           page_size, s.* EXCLUDE (site, number)
    FROM resolved_requests r JOIN session_log s ON s.site = r.site
    WHERE endpoint = 'sessions' AND problem IS NULL
      AND timezone(timezone, connected_at_utc)::DATE BETWEEN range_start AND range_end
      AND coalesce(station_id = station_filter, true)
      AND (cursor_time IS NULL OR connected_at_utc < cursor_time
           OR connected_at_utc = cursor_time AND session_id < cursor_id)
)
SELECT * EXCLUDE (page_size, own_cursor),
       CASE WHEN count(*) OVER request > page_size
            THEN max(own_cursor) FILTER (place = page_size) OVER request END AS next_cursor
FROM matches
WINDOW request AS (PARTITION BY request_id)
QUALIFY place <= page_size
