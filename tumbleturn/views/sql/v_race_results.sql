SELECT
    source_row, race_lane_id, if(isfinite(time_taken), time_taken, NULL) AS time_seconds,
    lane_number, swimmer_id, concat(first_name, ' ', last_name) AS swimmer_name,
    age AS swimmer_age, gender AS swimmer_gender,
    coached_divisions.*,
    race_id, pool_location, start_time AS race_start_time,
    scheduled_events.* EXCLUDE (meet_event_id),
    outcome.*,
    if(position_result IN ('DNS', 'DNF', 'DSQ'), 0, 1) AS completed_flag
FROM null_out_duplicates lane
JOIN races USING (race_id)
JOIN scheduled_events USING (meet_event_id)
JOIN coached_divisions USING (division_id)
JOIN swimmers USING (swimmer_id)
LEFT JOIN result_types outcome ON outcome.result_type_id = lane.result_type_id
WHERE lane_number BETWEEN 1 AND 8
