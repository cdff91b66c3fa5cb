-- uses: session_facts, daily_site, station_dimension, station_utilization, site_load_15min, energy_conservation
WITH keys (model, column_name, ids) AS (
    SELECT unnest(['source', 'stg_sessions', 'fct_charging_sessions']), 'session_id',
           list(session_id) FROM session_facts
    UNION ALL SELECT 'dim_stations', 'station_id', list(station_id) FROM station_dimension
    UNION ALL SELECT 'agg_station_utilization', 'station_id', list(station_id) FROM station_utilization
),
results (model, result) AS (
    SELECT model, unnest([
        ('not_null', column_name, len(ids) - list_count(ids)),
        ('unique', column_name, len(list_filter(map_values(list_histogram(ids)), lambda n: n > 1)))])
    FROM keys
    UNION ALL SELECT 'stg_sessions', unnest([
        ('not_null', 'station_id', count(*) - count(station_id)),
        ('not_null', 'kwh_delivered', count(*) - count(kwh_delivered)),
        ('not_null', 'connected_hours', count(*) - count(connected_hours)),
        ('non_negative', 'kwh_delivered', count(*) FILTER (kwh_delivered < 0)),
        ('non_negative', 'idle_hours', count(*) FILTER (idle_hours < 0)),
        ('between', 'connected_hours', count(*) FILTER (connected_hours NOT BETWEEN 0 AND 72)),
        ('between', 'request_fulfillment', count(*) FILTER (request_fulfillment NOT BETWEEN 0 AND 1)),
        ('expression', '', count(*) FILTER (charging_hours > connected_hours + 1e-9))])
    FROM session_facts
    UNION ALL SELECT 'agg_daily_site', unnest([
        ('between', 'share_requests_met', count(*) FILTER (share_requests_met NOT BETWEEN 0 AND 1)),
        ('expression', '', count(*) FILTER (sessions <= 0 OR round(energy_kwh, 3) < 0))])
    FROM daily_site
    UNION ALL SELECT 'agg_station_utilization', unnest([
        ('between', 'occupied_share', count(*) FILTER (round(occupied_share, 4) NOT BETWEEN 0 AND 1)),
        ('expression', '',
            count(*) FILTER (round(charging_share, 4) > round(occupied_share, 4) + 1e-9))])
    FROM station_utilization
    UNION ALL SELECT 'fct_site_load_15min', unnest([
        ('not_null', 'power_kw', count(*) - count(power_kw)),
        ('non_negative', 'power_kw', count(*) FILTER (power_kw < 0)),
        ('non_negative', 'charging_sessions', count(*) FILTER (charging_sessions < 0)),
        ('conserves_energy', '', (SELECT count(*) FROM energy_conservation WHERE NOT conserved))])
    FROM site_load_15min
)
SELECT model, result[1] AS check_name, result[2] AS column_name, coalesce(result[3], 0) AS failures
FROM results
