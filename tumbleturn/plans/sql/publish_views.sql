SELECT
    'v_race_results' AS view_name, count(*) AS row_count, count(DISTINCT swimmer_id) AS swimmers,
    ifnull(sum(points), 0)::BIGINT AS points
FROM v_race_results
UNION ALL SELECT 'v_swimmer_dim', count(*), count(DISTINCT swimmer_id), NULL
FROM v_swimmer_dim
UNION ALL
SELECT 'v_season_points', count(*), count(DISTINCT swimmer_id), ifnull(sum(total_points), 0)::BIGINT
FROM v_season_points
UNION ALL
SELECT 'v_weekly_trends', count(*), count(DISTINCT swimmer_id), ifnull(sum(points), 0)::BIGINT
FROM v_weekly_trends
UNION ALL SELECT 'v_coach_scorecard', count(*), NULL, ifnull(sum(total_points), 0)::BIGINT
FROM v_coach_scorecard
UNION ALL SELECT 'v_nomination_audit', count(*), count(DISTINCT swimmer_id), NULL
FROM v_nomination_audit
