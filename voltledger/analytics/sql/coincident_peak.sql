-- uses: site_load_15min
WITH monthly AS (
    SELECT *, date_trunc('month', timezone('UTC', interval_start_utc))::DATE AS month_start
    FROM site_load_15min
),
peaks AS (
    SELECT month_start, interval_start_utc AS peak_at_utc, sum(power_kw) AS network_kw
    FROM monthly GROUP BY month_start, interval_start_utc
    QUALIFY row_number() OVER (PARTITION BY month_start
                               ORDER BY round(network_kw::DECIMAL(38, 10), 4) DESC, peak_at_utc) = 1
)
SELECT month_start, site, peak_at_utc, network_kw,
       coalesce(sum(power_kw) FILTER (interval_start_utc = peak_at_utc), 0) AS site_kw,
       max(power_kw) AS own_peak_kw, site_kw / own_peak_kw AS coincidence
FROM monthly JOIN peaks USING (month_start)
GROUP BY month_start, site, peak_at_utc, network_kw
