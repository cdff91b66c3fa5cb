-- uses: session_facts, site_directory
SELECT station_id, site, count(*) AS sessions,
       sum(connected_hours) / observed_hours AS occupied_share,
       sum(charging_hours) / observed_hours AS charging_share,
       if(sum(connected_hours) = 0, NULL, sum(idle_hours) / sum(connected_hours))
           AS idle_share_of_occupied
FROM session_facts
JOIN (SELECT site, 24 * (last_date - first_date + 1) AS observed_hours FROM site_directory) USING (site)
GROUP BY station_id, site, observed_hours
