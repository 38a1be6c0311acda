SELECT * FROM songplays
