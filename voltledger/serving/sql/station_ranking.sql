-- uses: site_stations
SELECT site, sort_key,
       row_number() OVER (PARTITION BY site, sort_key ORDER BY score DESC, station_id) AS place,
       station_id, score::DOUBLE AS score
FROM (SELECT site, station_id, unnest(['occupied', 'idle', 'energy']) AS sort_key,
             unnest([round(occupied_share::DECIMAL(30, 12), 4),
                     round(coalesce(idle_share_of_occupied, 0)::DECIMAL(30, 12), 4),
                     round(total_kwh::DECIMAL(30, 8), 3)]) AS score
      FROM site_stations)
QUALIFY place <= 12
