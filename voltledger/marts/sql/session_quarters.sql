-- The energy of each session in each UTC quarter hour that it charges in.
WITH spans AS (
    SELECT session_id, site, kwh_delivered, epoch(connection_time)::BIGINT AS since,
           epoch(coalesce(done_charging_time, disconnect_time))::BIGINT AS until
    FROM stored_sessions WHERE kwh_delivered > 0 AND until > since
)
SELECT session_id, site, to_timestamp(quarter) AS interval_start_utc,
       kwh_delivered * (least(until, quarter + 900) - greatest(since, quarter)) / (until - since) AS kwh
FROM (SELECT *, unnest(range(since - since % 900, until, 900)) AS quarter FROM spans)
