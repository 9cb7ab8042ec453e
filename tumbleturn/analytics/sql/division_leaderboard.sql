SELECT
    division_id, division_label, dense_rank() OVER best_first AS division_rank,
    swimmer_id, swimmer_name, coach_name, races_completed, total_points, wins
FROM v_season_points
WHERE total_points > 0
WINDOW best_first AS (PARTITION BY division_id ORDER BY (total_points, wins) DESC)
