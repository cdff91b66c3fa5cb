-- uses: range_profiles
SELECT * EXCLUDE (purpose) FROM range_profiles WHERE purpose = 'request'
