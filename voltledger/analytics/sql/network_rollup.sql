-- uses: stays
SELECT month_start, ['cluster', 'site', 'network'][1 + grouping(place) + grouping(cluster)] AS grain,
       coalesce(place, '') AS site, coalesce(cluster, '') AS cluster_id, count(*) AS sessions,
       count(DISTINCT station_id) AS stations, count(DISTINCT user_id) AS identified_users,
       sum(kwh_delivered) AS energy_kwh, sum(departure - arrival) / 3600 AS connected_hours,
       sum(departure - charged) / 3600 AS idle_hours
FROM (SELECT *, site AS place, coalesce(cluster_id, '') AS cluster,
             date_trunc('month', timezone(timezone, connection_time))::DATE AS month_start FROM stays)
GROUP BY month_start, ROLLUP (place, cluster)
