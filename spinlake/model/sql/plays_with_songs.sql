SELECT * EXCLUDE (artist_name) FROM enriched
