-- uses: site_load_15min
WITH quarters AS (
    SELECT site, unnest(generate_series(min(interval_start_utc), max(interval_start_utc),
           INTERVAL 15 MINUTE)) AS interval_start_utc
    FROM site_load_15min GROUP BY site
),
curves AS (
    SELECT site, list_sort(list(coalesce(power_kw, 0))) AS powers,
           unnest([50, 75, 90, 95, 99]::BIGINT[]) AS time_percent
    FROM quarters LEFT JOIN site_load_15min USING (site, interval_start_utc) GROUP BY site
)
SELECT site, time_percent, len(powers) AS intervals, power_kw,
       list_sum(list_transform(powers, lambda kw: greatest(kw - power_kw, 0))) / 4 AS energy_above_kwh,
       powers[-1] AS peak_kw
FROM (SELECT *, powers[(time_percent * len(powers) + 99) // 100] AS power_kw FROM curves)
