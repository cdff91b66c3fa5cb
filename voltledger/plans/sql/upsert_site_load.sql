-- uses: merge_new_sessions
WITH spans AS (
    SELECT site, kwh_delivered, outcome = 'inserted' AS is_new, epoch(connection_time)::BIGINT AS since,
           epoch(coalesce(done_charging_time, disconnect_time))::BIGINT AS until
    FROM merge_new_sessions WHERE kwh_delivered > 0 AND until > since
),
shares AS (
    SELECT *, kwh_delivered * (least(until, quarter + 900) - greatest(since,
           quarter)) / (until - since) AS kwh
    FROM (SELECT *, unnest(range(since - since % 900, until, 900)) AS quarter FROM spans)
)
SELECT site, to_timestamp(quarter) AS interval_start_utc,
       CASE WHEN bool_and(is_new) THEN 'inserted' ELSE 'updated' END AS outcome,
       count(*) AS charging_sessions, sum(kwh) FILTER (is_new) AS added_kwh,
       sum(kwh) AS energy_kwh, 4 * sum(kwh) AS power_kw
FROM shares
GROUP BY site, quarter
HAVING bool_or(is_new)
