-- Each request with its parameters read, its defaults filled in and its first problem.
-- uses: site_directory
WITH decoded AS (
    SELECT DISTINCT *,
           list_transform([start_date, end_date], lambda text:
               CASE WHEN text SIMILAR TO '\d{4}-\d\d-\d\d' AND text >= '0001'
                   THEN try_cast(text AS DATE) END) AS dates,
           CASE WHEN page_cursor SIMILAR TO '[A-Za-z0-9_-]+=?=?'
                THEN try(decode(from_base64(translate(page_cursor, '-_', '+/')))) END AS cursor_text
    FROM api_requests
)
SELECT request_id, endpoint, site, timezone, nullif(station_id, '') AS station_filter,
       coalesce(dates[1], first_date) AS range_start, coalesce(dates[2], last_date) AS range_end,
       CASE WHEN page_limit IS NULL THEN 50
            WHEN page_limit SIMILAR TO '\d+' THEN try_cast(page_limit AS BIGINT) END AS page_size,
       timezone('UTC', try_strptime(cursor_text[1:26], '%Y-%m-%dT%H:%M:%S+00:00|')) AS cursor_time,
       cursor_text[27:] AS cursor_id,
       CASE WHEN endpoint NOT IN ('summary', 'daily', 'load-profile', 'stations', 'sessions')
           THEN 'unknown_endpoint'
            WHEN endpoint != 'stations' AND list_count(dates) < list_count([start_date, end_date])
                THEN 'bad_date'
            WHEN endpoint = 'sessions' AND coalesce(page_size, 0) NOT BETWEEN 1 AND 500 THEN 'bad_limit'
            WHEN timezone IS NULL THEN 'unknown_site'
            WHEN endpoint != 'stations' AND range_end < range_start THEN 'end_before_start'
            WHEN endpoint = 'sessions' AND page_cursor != '' AND cursor_time IS NULL THEN 'bad_cursor'
       END AS problem
FROM decoded LEFT JOIN site_directory USING (site)
