SELECT * FROM v_race_results WHERE completed_flag = 1 AND time_seconds IS NOT NULL
