SELECT site, count(*) AS requests, median(minutes) AS median_error_minutes,
       avg(abs(minutes)) AS mean_abs_error_minutes,
       avg((minutes < -30)::INT) AS share_early, avg((minutes > 30)::INT) AS share_late
FROM (SELECT site, (epoch(disconnect_time) - epoch(requested_departure)) / 60 AS minutes
       FROM stored_sessions)
WHERE minutes IS NOT NULL
GROUP BY site
