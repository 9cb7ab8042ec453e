SELECT source_row, race_id || '/' || lane_number AS label FROM race_lanes
