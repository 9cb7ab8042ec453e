SELECT
    coach_id, coach_name, stroke_type, count(*) AS entries,
    count(*) FILTER (position_result IN ('DNF', 'DSQ')) AS dnf_dsq,
    ((20000 * dnf_dsq + entries) // (2 * entries)) / 100 AS dnf_dsq_rate_pct
FROM v_race_results
GROUP BY 1, 2, 3
