WITH so_far AS (
    SELECT
        swimmer_id, season.week,
        coalesce(sum(points) FILTER (entry.week = season.week), 0)::BIGINT AS week_points,
        coalesce(sum(points), 0)::BIGINT AS season_points,
        count(*) FILTER (position_result = '1st') AS wins
    FROM v_race_results entry
    JOIN (SELECT DISTINCT week FROM v_race_results) season ON entry.week <= season.week
    GROUP BY ALL
), ranked AS (
    SELECT
        swimmer_id, week, division_id, week_points, season_points,
        dense_rank() OVER (PARTITION BY division_id, week ORDER BY (season_points, wins) DESC)
            AS standing
    FROM so_far
    JOIN v_swimmer_dim USING (swimmer_id)
)
SELECT *, lag(standing) OVER (PARTITION BY swimmer_id ORDER BY week) - standing AS places_gained
FROM ranked
