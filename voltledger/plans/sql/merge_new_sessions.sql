-- uses: ingest_sessions
SELECT *, CASE WHEN session_id IN (SELECT session_id FROM ingest_sessions)
               THEN 'seen_again' ELSE 'untouched' END AS outcome
FROM stored_sessions
UNION ALL BY NAME
SELECT *, 'inserted' AS outcome FROM ingest_sessions ANTI JOIN stored_sessions USING (session_id)
