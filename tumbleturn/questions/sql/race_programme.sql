SELECT
    race_id, meet_date, start_time AS race_start_time, pool_location, event_description,
    division_label, coach_name
FROM races
JOIN scheduled_events USING (meet_event_id)
JOIN coached_divisions USING (division_id)
