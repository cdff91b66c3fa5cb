SELECT session_id, site, kwh_requested, kwh_delivered,
       CASE WHEN coalesce(kwh_requested, 0) <= 0 THEN 'No request'
            WHEN kwh_delivered / kwh_requested >= 0.95 THEN 'Met' ELSE 'Short' END AS outcome,
       CASE WHEN outcome = 'Short' THEN kwh_requested - kwh_delivered END AS shortfall_kwh
FROM stored_sessions
