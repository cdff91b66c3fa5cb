-- uses: session_facts
SELECT station_id, min(site) AS site, min(space_id) AS space_id,
       min(local_date) AS first_session_date, max(local_date) AS last_session_date,
       count(*) AS sessions, sum(kwh_delivered) AS total_kwh
FROM session_facts
GROUP BY ALL
