-- uses: range_profiles
SELECT * EXCLUDE (purpose, request_id) FROM range_profiles WHERE purpose = 'season'
