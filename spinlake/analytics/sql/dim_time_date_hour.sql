SELECT * REPLACE (hour(start_time::DATE)::INT AS hour) FROM instants
