-- uses: session_facts
SELECT site, min(timezone) AS timezone, min(local_date) AS first_date,
       max(local_date) AS last_date, count(*) AS sessions,
       count(DISTINCT station_id) AS stations, sum(kwh_delivered) AS energy_kwh
FROM session_facts
GROUP BY ALL
