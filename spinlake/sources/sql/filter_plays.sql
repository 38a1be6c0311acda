SELECT * EXCLUDE (start_time, play_date, year, month) FROM plays
