SELECT
    count(*) AS entries,
    sum(points)::BIGINT AS total_points,
    sum(total_distance_m * completed_flag)::BIGINT AS metres_swum,
    sign(total_points)
        * ((200 * abs(total_points) + sum(completed_flag)) // nullif(2 * sum(completed_flag), 0))
        / 100 AS points_per_finish
FROM v_race_results
