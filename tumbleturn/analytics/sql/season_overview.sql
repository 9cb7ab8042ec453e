SELECT
    division_id, division_label, count(*) AS swimmers, sum(races_entered)::BIGINT AS entries,
    sum(total_points)::BIGINT AS total_points,
    string_agg(swimmer_name, ', ' ORDER BY swimmer_name) FILTER (division_rank = 1) AS winners
FROM v_season_points
LEFT JOIN (SELECT swimmer_id, division_rank FROM division_leaderboard) USING (swimmer_id)
GROUP BY ALL
