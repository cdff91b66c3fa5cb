SELECT site, user_id, (sum(count(*)) OVER (PARTITION BY site))::BIGINT AS site_sessions,
       count(*) AS estimated_sessions
FROM stored_sessions
WHERE user_id IS NOT NULL
GROUP BY site, user_id
QUALIFY 50 * estimated_sessions >= site_sessions
