SELECT site,
       CASE WHEN kwh_delivered = 0 THEN 'no_energy'
            WHEN done_charging_time < disconnect_time THEN 'stopped_while_plugged'
            WHEN disconnect_time < requested_departure THEN 'left_early' ELSE 'out_of_time' END AS cause,
       count(*) AS sessions, sum(kwh_requested - kwh_delivered) AS shortfall_kwh,
       count(*) / sum(count(*)) OVER (PARTITION BY site) AS share_of_unmet
FROM stored_sessions
WHERE kwh_requested > 0 AND kwh_delivered / kwh_requested < 0.95
GROUP BY site, cause
