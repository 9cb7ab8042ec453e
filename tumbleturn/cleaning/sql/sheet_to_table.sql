SELECT
    club_id, revision, source_row,
    cells[1] AS race_lane_id,
    nullif(cells[2], '') AS time_taken,
    nullif(cells[3], '') AS race_id,
    nullif(cells[4], '') AS lane_type_id,
    nullif(cells[5], '') AS swimmer_id,
    nullif(cells[6], '') AS result_type_id
FROM drop_blank_keys
WHERE entity = 'race_lanes'
