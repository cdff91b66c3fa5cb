-- uses: staged_sessions
SELECT *, request_fulfillment >= 0.95 AS request_met, idle_hours > 2 AS overstayed FROM staged_sessions
