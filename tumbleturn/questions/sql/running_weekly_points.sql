SELECT now.*, count(*) AS weeks, avg(so_far.points) AS mean_points
FROM weekly_points now
JOIN weekly_points so_far ON so_far.division_id = now.division_id AND so_far.week <= now.week
GROUP BY ALL
