SELECT
    (SELECT count(*) FROM v_season_points) AS swimmers,
    (SELECT count(*) FROM season_overview) AS divisions,
    count(*) AS entries,
    ifnull(sum(points), 0)::BIGINT AS total_points,
    ((20000 * count(*) FILTER (position_result IN ('DNF', 'DSQ')) + entries)
        // nullif(2 * entries, 0)) / 100 AS dnf_dsq_rate_pct,
    (SELECT count(*) FROM v_weekly_trends) AS timed_swims,
    (SELECT count(*) FROM unnominated_entries) AS unnominated
FROM v_race_results
