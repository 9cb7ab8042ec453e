SELECT * EXCLUDE (gain_ms), sign(gain_ms) * ((abs(gain_ms) + 5) // 10) / 100 AS improvement_seconds
FROM (
    SELECT
        source_row, swimmer_id, swimmer_name, division_label, week, time_seconds AS time_this_week,
        lag(time_seconds) OVER season AS prev_week_time, lag(ms) OVER season - ms AS gain_ms
    FROM freestyle_swims
    WINDOW season AS (PARTITION BY swimmer_id ORDER BY week, source_row)
    QUALIFY row_number() OVER season > 1
)
ORDER BY improvement_seconds DESC, swimmer_id, week, source_row
LIMIT 15
