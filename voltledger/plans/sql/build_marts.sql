-- uses: session_facts, daily_site, station_dimension, station_utilization, site_load_15min, mart_checks
WITH models (model, row_count, sessions, energy_kwh) AS (
    SELECT unnest(['stg_sessions', 'fct_charging_sessions']), count(*), count(*),
           coalesce(sum(kwh_delivered), 0) FROM session_facts
    UNION ALL SELECT 'agg_daily_site', count(*), sum(sessions),
           coalesce(sum(round(energy_kwh, 3)), 0) FROM daily_site
    UNION ALL SELECT 'dim_stations', count(*), sum(sessions), coalesce(sum(round(total_kwh, 3)), 0)
    FROM station_dimension
    UNION ALL SELECT 'agg_station_utilization', count(*), sum(sessions), NULL FROM station_utilization
    UNION ALL SELECT 'fct_site_load_15min', count(*), sum(charging_sessions),
                     coalesce(sum(round(energy_kwh::DECIMAL(38, 12), 6)), 0) FROM site_load_15min
)
SELECT model, row_count, coalesce(sessions, 0)::BIGINT AS sessions, energy_kwh::DOUBLE AS energy_kwh,
       (SELECT count(*) FROM mart_checks c WHERE c.model = models.model AND failures > 0)
           AS failed_checks
FROM models
