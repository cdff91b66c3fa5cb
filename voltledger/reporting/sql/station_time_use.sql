-- uses: station_utilization
SELECT station_id, site,
       row_number() OVER (ORDER BY round(occupied_share::DECIMAL(38, 12), 4) DESC, station_id, site)
           AS place,
       occupied_share, charging_share, occupied_share * idle_share_of_occupied AS idle_share
FROM station_utilization
