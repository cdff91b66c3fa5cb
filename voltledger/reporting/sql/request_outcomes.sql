-- uses: session_facts
SELECT ['< 2 h', '2-4 h', '4-8 h',
       '8 h +'][1 + len(list_filter([2, 4, 8], lambda hours: connected_hours >= hours))] AS stay_bucket,
       row_number() OVER (ORDER BY min(connected_hours)) AS place, count(*) AS requests,
       count(*) FILTER (request_met) / count(*) AS share_met, min(connected_hours) AS min_hours
FROM session_facts
WHERE kwh_requested IS NOT NULL
GROUP BY stay_bucket
