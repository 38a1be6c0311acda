SELECT DISTINCT * EXCLUDE (start_time, play_date, year, month, file_date) FROM on_time_events
