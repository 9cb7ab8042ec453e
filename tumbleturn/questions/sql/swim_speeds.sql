SELECT
    source_row, total_distance_m / time_seconds AS metres_per_second,
    time_seconds * 100 / nullif(total_distance_m, 0) AS seconds_per_100m
FROM valid_swims
