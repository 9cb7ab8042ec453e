SELECT
    source_row, swimmer_id, swimmer_name, week, time_seconds, running_avg_seconds AS running_avg,
    max(races_so_far) OVER (PARTITION BY swimmer_id, week) AS races_so_far
FROM running_average
WHERE swimmer_name = (
    SELECT swimmer_name FROM freestyle_swims GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
