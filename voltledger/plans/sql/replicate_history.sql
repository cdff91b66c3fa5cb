-- Two sites over three years.
-- uses: session_facts
WITH spanned AS (
    SELECT *, floor((max(epoch(connected_at_utc)) OVER () - min(epoch(connected_at_utc)) OVER ()) / 86400)::INT + 1 AS span
    FROM session_facts
),
copies AS (
    SELECT *, unnest([1, 2]) AS site_no
    FROM (SELECT *, unnest(range(3 * 365 // span + 1)) AS period FROM spanned)
)
SELECT concat_ws('-', session_id, site_no, period) AS session_id, printf('site_%03d', site_no) AS site,
       concat_ws('-', station_id, site_no) AS station_id, user_id,
       connected_at_utc + to_hours(24 * period * span) AS connected_at_utc,
       connected_at_local + to_hours(24 * period * span) AS connected_at_local,
       connected_hours, charging_hours, kwh_delivered, kwh_requested, request_met
FROM copies
