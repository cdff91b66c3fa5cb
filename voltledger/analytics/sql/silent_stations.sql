-- uses: stays
WITH silences AS (
    SELECT site, station_id, max(departure) OVER station AS since,
           coalesce(lead(arrival) OVER station, max(arrival) OVER (PARTITION BY site)) AS until,
           lead(arrival) OVER station IS NOT NULL AS resumed
    FROM stays WINDOW station AS (PARTITION BY site, station_id ORDER BY arrival, session_id)
    QUALIFY until - since >= 168 * 3600
)
SELECT site, station_id, to_timestamp(since) AS silent_from, to_timestamp(until) AS silent_until,
       (until - since) / 3600 AS silent_hours, resumed,
       (SELECT count(*) FROM stays s WHERE s.site = silences.site AND arrival > since
           AND arrival < until) AS site_sessions
FROM silences
