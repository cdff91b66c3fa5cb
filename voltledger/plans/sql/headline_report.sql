-- uses: session_facts, station_utilization, stored_power
SELECT count(*) AS sessions, count(DISTINCT station_id) AS stations,
       count(DISTINCT user_id) AS identified_users,
       min(local_date) AS first_date, max(local_date) AS last_date,
       sum(kwh_delivered) AS energy_kwh, sum(kwh_delivered) / count(*) AS avg_kwh,
       quantile_cont(connected_hours, 0.5) AS median_connected_hours,
       quantile_cont(charging_hours, 0.5) AS median_charging_hours,
       count(*) FILTER (request_met) / nullif(count(kwh_requested), 0) AS share_requests_met,
       avg(overstayed::INT) AS share_overstayed,
       (SELECT avg(round(occupied_share::DECIMAL(38, 12), 4)) FROM station_utilization)
           AS avg_occupied_share,
       (SELECT avg(round(charging_share::DECIMAL(38, 12), 4)) FROM station_utilization)
           AS avg_charging_share,
       (SELECT max(stored_kw) FROM stored_power) AS peak_kw,
       (SELECT interval_start_local FROM stored_power
        ORDER BY stored_kw DESC, interval_start_utc, site LIMIT 1) AS peak_at
FROM session_facts
