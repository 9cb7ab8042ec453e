SELECT
    division_id, division_label, week, swimmer_id, swimmer_name,
    sum(points)::BIGINT AS weekly_points
FROM v_race_results
GROUP BY 1, 2, 3, 4, 5
QUALIFY weekly_points IS NOT DISTINCT FROM max(weekly_points) OVER (PARTITION BY division_id, week)
