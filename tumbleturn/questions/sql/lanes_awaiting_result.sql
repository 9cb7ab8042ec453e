SELECT source_row, race_id, lane_number, swimmer_id, time_taken
FROM race_lanes
WHERE swimmer_id IS NOT NULL AND result_type_id IS NULL
