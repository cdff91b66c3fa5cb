-- uses: session_quarters, site_directory
SELECT site, interval_start_utc, timezone(timezone, interval_start_utc) AS interval_start_local,
       count(*) AS charging_sessions, sum(kwh) AS energy_kwh, 4 * sum(kwh) AS power_kw
FROM session_quarters JOIN site_directory USING (site)
GROUP BY site, timezone, interval_start_utc
