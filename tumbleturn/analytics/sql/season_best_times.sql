SELECT DISTINCT ON (stroke_type, division_id)
    stroke_type, division_id, division_label, swimmer_id, swimmer_name,
    time_seconds AS fastest_time, week AS set_in_week
FROM timed_swims
ORDER BY time_seconds, week, source_row
