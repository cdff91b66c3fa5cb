-- The load profile of every site for one season and for its history, and of every accepted request.
-- uses: resolved_requests, site_directory, site_load_15min
WITH ranges (purpose, request_id, site, range_start, range_end) AS (
    SELECT 'season', NULL, site, DATE '2023-10-23', DATE '2024-03-15' FROM site_directory
    UNION ALL SELECT 'history', NULL, site, first_date, last_date FROM site_directory
    UNION ALL SELECT 'request', request_id, site, range_start, range_end
    FROM resolved_requests WHERE endpoint = 'load-profile' AND problem IS NULL
),
grid AS (
    SELECT *, range_end - range_start + 1 - weekend_days AS weekdays, unnest(range(96)) AS slot
    FROM (SELECT *, len(list_filter(generate_series(range_start, range_end, INTERVAL 1 DAY),
                                    lambda day: isodow(day) > 5)) AS weekend_days FROM ranges)
),
intervals AS (
    SELECT site, power_kw, interval_start_local::DATE AS day,
           epoch(interval_start_local)::BIGINT % 86400 // 900 AS slot
    FROM site_load_15min
)
SELECT purpose, request_id, g.site, g.slot,
       printf('%02d:%02d', g.slot // 4, g.slot % 4 * 15) AS slot_time,
       weekdays, weekend_days,
       coalesce(sum(power_kw / weekdays) FILTER (isodow(day) <= 5), 0) AS weekday_avg_kw,
       coalesce(max(power_kw) FILTER (isodow(day) <= 5), 0) AS weekday_max_kw,
       coalesce(sum(power_kw / weekend_days) FILTER (isodow(day) > 5), 0) AS weekend_avg_kw,
       coalesce(max(power_kw) FILTER (isodow(day) > 5), 0) AS weekend_max_kw
FROM grid g LEFT JOIN intervals i
  ON i.site = g.site AND i.slot = g.slot AND day BETWEEN range_start AND range_end
GROUP BY ALL
