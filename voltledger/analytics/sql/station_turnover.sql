-- uses: stays
SELECT site, station_id, count(gap) AS handovers, count(*) FILTER (gap < 0) AS overlapping,
       count(*) FILTER (gap BETWEEN 0 AND 900) AS quick,
       count(*) FILTER (gap BETWEEN 0 AND 900 AND idle_before > 7200) AS quick_after_overstay,
       median(gap / 3600) FILTER (gap >= 0) AS median_gap_hours
FROM (SELECT site, station_id, arrival - lag(departure) OVER station AS gap,
             lag(departure - charged) OVER station AS idle_before
      FROM stays WINDOW station AS (PARTITION BY site, station_id ORDER BY arrival, session_id))
GROUP BY site, station_id
