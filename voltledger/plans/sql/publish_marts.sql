-- uses: daily_site, station_dimension, station_utilization, site_load_15min, site_directory, mart_checks
WITH published (table_name, site, sessions) AS (
    SELECT 'fct_charging_sessions', site, 1 FROM stored_sessions
    UNION ALL SELECT 'agg_daily_site', site, sessions FROM daily_site
    UNION ALL SELECT 'dim_stations', site, sessions FROM station_dimension
    UNION ALL SELECT 'agg_station_utilization', site, sessions FROM station_utilization
    UNION ALL SELECT 'fct_site_load_15min', site, charging_sessions FROM site_load_15min
    UNION ALL SELECT 'sites', site, sessions FROM site_directory
)
SELECT table_name, site, count(*) AS row_count, sum(sessions)::BIGINT AS sessions
FROM published
WHERE (SELECT sum(failures) FROM mart_checks) = 0
GROUP BY table_name, site
