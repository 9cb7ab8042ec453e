SELECT source_row, race_id, lane_number, swimmer_id, time_taken
FROM race_lanes
WHERE ifnull(lane_number, 0) NOT BETWEEN 1 AND 8 OR (time_taken <= 0 AND swimmer_id <> '')
