SELECT
    source_row, swimmer_id, swimmer_name, division_id, division_label, stroke_type,
    event_description, week, meet_date, time_seconds, position_result, points
FROM timed_swims
