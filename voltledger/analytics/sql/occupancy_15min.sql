-- uses: stays
SELECT site, to_timestamp(quarter) AS interval_start_utc, count(*) AS plugged_sessions,
       count(*) FILTER (arrival >= quarter) AS arrivals,
       sum(least(departure, quarter + 900) - greatest(arrival, quarter)) / 900 AS avg_plugged,
       sum(greatest(least(charged, quarter + 900) - greatest(arrival, quarter), 0)) / 900
           AS avg_charging,
       sum(greatest(least(departure, quarter + 900) - greatest(charged, quarter), 0)) / 900 AS avg_idle
FROM (SELECT *, unnest(range(arrival - arrival % 900, departure, 900)) AS quarter FROM stays)
GROUP BY site, quarter
