-- Readable lines with the rules that they break; the reason is empty for valid ones.
-- uses: flatten_sessions
SELECT * EXCLUDE (hours), concat_ws(';',
    CASE WHEN hours <= 0 THEN 'disconnect_before_connect' END,
    CASE WHEN kwh_delivered < 0 THEN 'negative_energy' END,
    CASE WHEN done_charging_time < connection_time OR done_charging_time > disconnect_time
         THEN 'done_charging_outside_session' END,
    CASE WHEN hours > 0 AND kwh_delivered / hours > 30 + 1e-12 THEN 'implausible_average_power' END,
    CASE WHEN hours > 72 THEN 'session_longer_than_72h' END) AS reason
FROM (SELECT *, (epoch(disconnect_time) - epoch(connection_time)) / 3600 AS hours FROM flatten_sessions)
