-- uses: site_directory, session_facts
SELECT site, iso_weekday, arrival_hour, count(session_id) AS sessions,
       count(session_id) / any_value(site_sessions) AS share_of_site,
       avg(connected_hours) AS avg_connected_hours, avg(kwh_delivered) AS avg_kwh
FROM (SELECT site, site_sessions, cell // 24 + 1 AS iso_weekday, cell % 24 AS arrival_hour
      FROM (SELECT site, sessions AS site_sessions, unnest(range(168)) AS cell FROM site_directory))
LEFT JOIN session_facts USING (site, iso_weekday, arrival_hour)
GROUP BY site, iso_weekday, arrival_hour
