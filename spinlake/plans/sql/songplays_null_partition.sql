SELECT * FROM songplays WHERE start_time IS NULL
