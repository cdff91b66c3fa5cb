-- uses: site_load_15min
SELECT is_weekend, strftime(clock, '%H:%M') AS slot_time, epoch(clock) % 86400 / 3600 AS time_of_day,
       observed_days, sum(power_kw / observed_days) AS avg_kw
FROM (SELECT power_kw, interval_start_local AS clock, isodow(clock) > 5 AS is_weekend,
             count(DISTINCT clock::DATE) OVER (PARTITION BY is_weekend) AS observed_days
      FROM site_load_15min)
GROUP BY ALL
