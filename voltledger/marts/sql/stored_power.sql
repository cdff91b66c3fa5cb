-- The load curve with its power at the four decimals by which peaks are compared.
-- uses: site_load_15min
SELECT *, round(power_kw::DECIMAL(38, 11), 4)::DOUBLE AS stored_kw FROM site_load_15min
