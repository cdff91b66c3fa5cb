-- uses: stays
SELECT a.session_id AS first_session_id, b.session_id AS second_session_id, station_id,
       b.connection_time AS overlap_start, least(a.departure, b.departure) - b.arrival AS overlap_seconds
FROM stays a JOIN stays b USING (station_id)
WHERE (a.arrival, a.session_id) < (b.arrival, b.session_id) AND overlap_seconds > 0
