-- uses: station_utilization, station_dimension
SELECT u.site, station_id,
       row_number() OVER (PARTITION BY u.site
                          ORDER BY round(occupied_share::DECIMAL(38, 12), 4) DESC, station_id) AS place,
       space_id, u.sessions, total_kwh, u.* EXCLUDE (site, station_id, sessions),
       first_session_date, last_session_date
FROM station_utilization u JOIN station_dimension USING (station_id)
