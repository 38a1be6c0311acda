SELECT * FROM songplays WHERE year = 2018
