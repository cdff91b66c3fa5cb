-- uses: session_facts, site_load_15min
WITH delivered AS (
    SELECT site, sum(kwh_delivered) FILTER (counted) AS delivered_kwh,
           count(*) FILTER (NOT counted) AS unspread_sessions,
           coalesce(sum(kwh_delivered) FILTER (NOT counted), 0) AS unspread_kwh
    FROM (SELECT *, kwh_delivered > 0 AND charging_hours > 0 AS counted FROM session_facts)
    GROUP BY site HAVING bool_or(counted)
)
SELECT site, delivered_kwh, sum(energy_kwh) AS load_kwh, count(energy_kwh) AS intervals,
       coalesce(abs(load_kwh - delivered_kwh) <= delivered_kwh / 1000 + 0.01, false) AS conserved,
       unspread_sessions, unspread_kwh
FROM delivered LEFT JOIN site_load_15min USING (site)
GROUP BY site, delivered_kwh, unspread_sessions, unspread_kwh
