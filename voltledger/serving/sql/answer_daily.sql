-- uses: resolved_requests, daily_site
SELECT request_id, local_date, d.* EXCLUDE (local_date)
FROM resolved_requests r JOIN daily_site d ON d.site = r.site AND local_date BETWEEN range_start
       AND range_end
WHERE endpoint = 'daily' AND problem IS NULL
