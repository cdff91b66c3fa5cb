SELECT session_id, site, station_id, space_id, user_id, timezone,
       to_timestamp(arrival) AS connected_at_utc, to_timestamp(departure) AS disconnected_at_utc,
       to_timestamp(charged) AS charging_done_at_utc, clock AS connected_at_local,
       kwh_delivered, kwh_requested, minutes_available,
       (departure - arrival) / 3600 AS connected_hours, (charged - arrival) / 3600 AS charging_hours,
       clock::DATE AS local_date, hour(clock) AS arrival_hour, isodow(clock) AS iso_weekday,
       isodow(clock) IN (6, 7) AS is_weekend, (departure - charged) / 3600 AS idle_hours,
       if(charged = arrival, NULL, kwh_delivered / charging_hours) AS avg_charging_kw,
       kwh_requested IS NOT NULL AS has_request,
       if(kwh_requested > 0, least(1, kwh_delivered / kwh_requested), NULL) AS request_fulfillment
FROM (SELECT *, timezone(timezone, connection_time) AS clock, epoch(connection_time) AS arrival,
             epoch(disconnect_time) AS departure,
             coalesce(epoch(done_charging_time), departure) AS charged
      FROM stored_sessions)
