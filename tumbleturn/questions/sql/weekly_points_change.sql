SELECT *, points - lag(points) OVER (PARTITION BY division_id ORDER BY week) AS change
FROM weekly_points
