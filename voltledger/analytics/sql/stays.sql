-- Sessions with their times in epoch seconds.
SELECT *, epoch(connection_time)::BIGINT AS arrival, epoch(disconnect_time)::BIGINT AS departure,
       epoch(coalesce(done_charging_time, disconnect_time))::BIGINT AS charged
FROM stored_sessions
