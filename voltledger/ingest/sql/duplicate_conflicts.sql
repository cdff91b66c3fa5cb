-- uses: validated_lines
SELECT session_id, count(*) AS copies, count(DISTINCT site) AS sites,
       count(DISTINCT (site, file_name)) AS files,
       count(DISTINCT (site_id, cluster_id, station_id, space_id, user_id, timezone, connection_time,
                       disconnect_time, done_charging_time, kwh_delivered, kwh_requested,
                       miles_requested, wh_per_mile, minutes_available, requested_departure,
                       payment_required, user_input_count)) AS versions,
       min(site) AS kept_site,
       first(file_name || ':' || line_no ORDER BY site, file_name, line_no) AS kept_source,
       first(kwh_delivered ORDER BY site, file_name, line_no) AS kept_kwh,
       min(kwh_delivered) AS min_kwh, max(kwh_delivered) AS max_kwh
FROM validated_lines
WHERE reason = ''
GROUP BY session_id
HAVING count(*) > 1
