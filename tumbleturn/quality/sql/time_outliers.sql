WITH ordered AS (
    SELECT event_type_id, division_label, list(time_seconds ORDER BY time_seconds) AS times
    FROM timed_swims
    GROUP BY ALL
), medians AS (
    SELECT * EXCLUDE (times), times[(len(times) + 1) // 2] AS median_time, len(times) AS group_swims
    FROM ordered
)
SELECT
    source_row, swimmer_id, event_type_id, division_label, time_seconds, median_time, group_swims,
    if(time_seconds < median_time / 2, 'too_fast', 'too_slow') AS verdict
FROM timed_swims
JOIN medians USING (event_type_id, division_label)
WHERE time_seconds < median_time / 2 OR time_seconds > median_time * 2
