SELECT * EXCLUDE (is_new) FROM latest_profiles WHERE NOT is_new
