SELECT
    source_row, nullif(race_lane_id, '') AS race_lane_id, time_taken,
    nullif(race_id, '') AS race_id, lane_number, nullif(swimmer_id, '') AS swimmer_id,
    nullif(result_type_id, '') AS result_type_id,
    make_timestamp(epoch_us(recorded_at)) AS recorded_at, nullif(remark, '') AS remark
FROM race_lanes
