SELECT source_row, race_id, swimmer_id, position_result FROM v_race_results WHERE completed_flag = 0
