SELECT * FROM songplays LEFT JOIN artist_names USING (artist_id)
