SELECT swimmer_id, swimmer_name, total_points, wins
FROM v_season_points
ORDER BY total_points DESC, wins DESC, swimmer_id
LIMIT 10
