SELECT
    source_row, swimmer_id, swimmer_name, week, time_seconds,
    sign(total_ms) * ((abs(total_ms) + 5 * n) // (10 * n)) / 100 AS running_avg_seconds,
    n AS races_so_far
FROM (
    SELECT *, (sum(ms) OVER season)::BIGINT AS total_ms, row_number() OVER season AS n
    FROM freestyle_swims
    WINDOW season AS (PARTITION BY swimmer_id ORDER BY week, source_row)
)
