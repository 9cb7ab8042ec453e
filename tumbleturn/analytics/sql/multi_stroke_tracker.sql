SELECT
    source_row, swimmer_id, swimmer_name AS competitor, event_description, race_start_time,
    position_result AS result, time_seconds, points
FROM v_race_results
WHERE (week, swimmer_age, swimmer_gender) = (2, 13, 'M')
QUALIFY list_has_all(
    list(DISTINCT stroke_type) OVER (PARTITION BY swimmer_id), ['freestyle', 'butterfly', 'medley']
)
