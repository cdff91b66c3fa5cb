-- uses: session_facts
SELECT site, local_date, is_weekend, count(*) AS sessions, count(DISTINCT user_id) AS identified_users,
       sum(kwh_delivered) AS energy_kwh, avg(connected_hours) AS avg_connected_hours,
       avg(idle_hours) AS avg_idle_hours,
       count(*) FILTER (request_met) / nullif(count(kwh_requested), 0) AS share_requests_met,
       avg(overstayed::INT) AS share_overstayed
FROM session_facts
GROUP BY ALL
