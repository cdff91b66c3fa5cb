-- uses: session_log, site_directory
WITH matches AS (
    SELECT site, row_number() OVER (PARTITION BY site ORDER BY number) AS place,
           s.* EXCLUDE (site, number)
    FROM session_log s JOIN site_directory USING (site)
    WHERE timezone(timezone, connected_at_utc)::DATE BETWEEN first_date AND last_date
)
SELECT * EXCLUDE (own_cursor),
       CASE WHEN count(*) OVER log > 50
            THEN max(own_cursor) FILTER (place = 50) OVER log END AS next_cursor
FROM matches
WINDOW log AS (PARTITION BY site)
QUALIFY place <= 50
