-- uses: session_facts
SELECT user_id, count(*) AS sessions, count(DISTINCT site) AS sites,
       first(site ORDER BY visits DESC, site) AS home_site,
       min(local_date) AS first_date, max(local_date) AS last_date, sum(kwh_delivered) AS energy_kwh,
       median(connected_hours) AS median_connected_hours, sum(idle_hours) AS idle_hours,
       count(*) FILTER (request_met) / nullif(count(kwh_requested), 0) AS share_requests_met
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, site) AS visits
       FROM session_facts WHERE user_id IS NOT NULL)
GROUP BY user_id
