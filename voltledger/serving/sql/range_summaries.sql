-- The summary of every site for March 2024, and of every accepted summary request.
-- uses: resolved_requests, site_directory, session_facts, stored_power
WITH ranges AS (
    SELECT NULL AS request_id, site, timezone, DATE '2024-03-01' AS range_start,
           DATE '2024-03-31' AS range_end
    FROM site_directory
    UNION ALL
    SELECT request_id, site, timezone, range_start, range_end
    FROM resolved_requests WHERE endpoint = 'summary' AND problem IS NULL
),
totals AS (
    SELECT request_id, r.site, range_start, range_end, range_end - range_start + 1 AS range_days,
           count(session_id) AS sessions, count(DISTINCT user_id) AS identified_users,
           sum(coalesce(kwh_delivered, 0)) AS energy_kwh,
           avg(connected_hours) AS avg_connected_hours, avg(idle_hours) AS avg_idle_hours,
           count(*) FILTER (request_met) / nullif(count(kwh_requested), 0) AS share_requests_met,
           avg(overstayed::INT) AS share_overstayed
    FROM ranges r LEFT JOIN session_facts f
      ON f.site = r.site AND timezone(r.timezone, connected_at_utc)::DATE BETWEEN range_start
          AND range_end
    GROUP BY ALL
)
SELECT t.*, max(stored_kw) AS peak_kw,
       first(interval_start_local ORDER BY stored_kw DESC, interval_start_utc) AS peak_at
FROM totals t LEFT JOIN stored_power p
  ON p.site = t.site AND interval_start_local::DATE BETWEEN range_start AND range_end
GROUP BY ALL
