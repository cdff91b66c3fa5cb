-- uses: stored_power
SELECT site, date_trunc('month', interval_start_local)::DATE AS month_start,
       interval_start_utc AS peak_at_utc, interval_start_local AS peak_at_local,
       power_kw AS peak_kw, charging_sessions AS peak_sessions, sum(energy_kwh) OVER month AS energy_kwh,
       sum(energy_kwh) OVER month / (power_kw * 24 * day(last_day(month_start))) AS load_factor
FROM stored_power
WINDOW month AS (PARTITION BY site, month_start)
QUALIFY row_number() OVER (month ORDER BY stored_kw DESC, interval_start_utc) = 1
