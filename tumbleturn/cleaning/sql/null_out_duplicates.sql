SELECT
    source_row, race_lane_id, time_taken, race_id, lane_number,
    if(nulled, NULL, swimmer_id) AS swimmer_id,
    if(nulled, NULL, result_type_id) AS result_type_id,
    nulled
FROM (
    SELECT DISTINCT
        *,
        swimmer_id IS NOT NULL
            AND source_row > min(source_row) OVER (PARTITION BY race_id, swimmer_id) AS nulled
    FROM race_lanes
)
