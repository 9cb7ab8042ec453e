-- Season totals of the swimmers who have an entry.
SELECT
    swimmer_id,
    count(*) AS races_entered,
    count(*) FILTER (completed_flag = 1) AS races_completed,
    coalesce(sum(points), 0)::BIGINT AS total_points,
    count(*) FILTER (position_result = '1st') AS wins,
    count(*) FILTER (position_result IN ('DNF', 'DSQ')) AS dnf_dsq,
    max(week) AS last_week
FROM v_race_results
GROUP BY ALL
