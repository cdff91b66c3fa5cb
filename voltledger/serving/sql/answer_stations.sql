-- uses: resolved_requests, site_stations
SELECT request_id, s.*
FROM resolved_requests r JOIN site_stations s ON s.site = r.site
WHERE endpoint = 'stations' AND problem IS NULL
