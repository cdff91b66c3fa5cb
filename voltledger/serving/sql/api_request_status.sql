-- uses: resolved_requests
SELECT request_id,
       CASE WHEN problem IS NULL THEN 200 WHEN problem LIKE 'unknown%' THEN 404
           ELSE 422 END::BIGINT AS status,
       problem,
       CASE WHEN problem IS NULL AND endpoint != 'stations' THEN range_start END AS range_start,
       CASE WHEN problem IS NULL AND endpoint != 'stations' THEN range_end END AS range_end
FROM resolved_requests
