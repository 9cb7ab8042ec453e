SELECT
    coach_name, division_id, division_label,
    count(DISTINCT swimmer_id) AS swimmer_count,
    count(*) AS races_entered,
    count(*) FILTER (completed_flag = 1) AS races_completed,
    sum(points)::BIGINT AS total_points,
    sign(total_points) * ((200 * abs(total_points) + swimmer_count) // (2 * swimmer_count)) / 100
        AS points_per_swimmer,
    count(*) FILTER (position_result = '1st') AS wins,
    count(*) FILTER (position_result IN ('DNF', 'DSQ')) AS dnf_dsq,
    ((20000 * dnf_dsq + races_entered) // (2 * races_entered)) / 100 AS dnf_dsq_rate_pct
FROM v_race_results
GROUP BY 1, 2, 3
