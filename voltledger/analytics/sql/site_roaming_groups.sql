WITH RECURSIVE visits AS (SELECT DISTINCT site, user_id FROM stored_sessions),
links AS (
    SELECT a.site, b.site AS other FROM visits a JOIN visits b USING (user_id)
    WHERE a.site != b.site GROUP BY ALL HAVING count(*) >= 2
),
reachable (site, member) AS (
    SELECT site, site FROM visits
    UNION
    SELECT r.site, other FROM reachable r JOIN links l ON l.site = r.member
)
SELECT site, min(member) AS group_site, count(*) AS group_sites, sum(sessions)::BIGINT AS group_sessions,
       (SELECT count(*) FROM links l WHERE l.site = reachable.site) AS linked_sites
FROM reachable JOIN (SELECT site AS member, count(*) AS sessions FROM stored_sessions GROUP BY site)
       USING (member)
GROUP BY site
