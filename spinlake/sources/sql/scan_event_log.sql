SELECT * EXCLUDE (file_path, is_readable) FROM raw_events
