SELECT ts, start_time, play_date AS datetime FROM plays
