-- uses: parsed_lines, kept_lines
WITH entries AS (
    SELECT session_id, site, connection_time, user_input_count,
           unnest(parsing.entries) AS entry, unnest(parsing.edits) AS edit,
           unnest(range(user_input_count)) AS place
    FROM parsed_lines SEMI JOIN kept_lines USING (site, file_name, line_no)
    WHERE user_input_count >= 2
)
SELECT session_id, row_number() OVER history AS revision, site,
       CASE WHEN isfinite(edit) THEN timezone('UTC', edit) END AS modified_at,
       (epoch(modified_at) - epoch(connection_time))::BIGINT AS seconds_after_connection,
       try_cast(entry ->> 'kWhRequested' AS DOUBLE) AS kwh_requested,
       lag(try_cast(entry ->> 'kWhRequested' AS DOUBLE)) OVER history AS previous_kwh_requested,
       try_cast(entry ->> 'minutesAvailable' AS DOUBLE) AS minutes_available,
       revision = user_input_count AS is_kept
FROM entries
WINDOW history AS (PARTITION BY session_id ORDER BY edit, place DESC)
