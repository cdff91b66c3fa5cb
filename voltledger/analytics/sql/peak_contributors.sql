-- uses: monthly_demand_peaks, session_quarters, session_facts
SELECT site, month_start, session_id, peak_at_utc, station_id, user_id, 4 * kwh AS contribution_kw,
       4 * kwh / peak_kw AS share_of_peak, idle_hours AS slack_hours
FROM session_quarters JOIN session_facts USING (site, session_id) JOIN monthly_demand_peaks USING (site)
WHERE interval_start_utc = peak_at_utc
