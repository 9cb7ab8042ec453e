SELECT swimmer_id, if(races_entered > 0, total_points / races_entered, NULL) AS points_per_race
FROM v_season_points
