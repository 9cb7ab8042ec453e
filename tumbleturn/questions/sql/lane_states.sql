SELECT
    source_row,
    CASE WHEN swimmer_id IS NULL THEN 'empty'
         WHEN result_type_id IS NULL THEN 'awaiting result'
         WHEN time_taken > 0 THEN 'timed'
         ELSE 'untimed' END AS state,
    CASE lane_number WHEN 1 THEN 'outside' WHEN 8 THEN 'outside' ELSE 'other' END AS side
FROM race_lanes
