-- uses: site_load_15min
SELECT * EXCLUDE (interval_start_local) FROM site_load_15min
