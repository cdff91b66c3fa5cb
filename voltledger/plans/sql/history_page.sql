-- uses: replicate_history
SELECT row_number() OVER (ORDER BY connected_at_utc DESC, session_id DESC) AS place,
       count(*) OVER () AS matching_sessions, * EXCLUDE (site)
FROM replicate_history
WHERE site = 'site_002'
  AND (SELECT max(connected_at_local)::DATE FROM replicate_history) - connected_at_local::DATE
      BETWEEN 30 AND 394
QUALIFY place BETWEEN 201 AND 250
