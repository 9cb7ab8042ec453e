SELECT
    totalled_over,
    if(totalled_over & 4 > 0, 'ALL', week::VARCHAR) AS week,
    if(totalled_over & 2 > 0, 'ALL', stroke_type) AS stroke_type,
    if(totalled_over & 1 > 0, 'ALL', division_label) AS division_label,
    count(*) AS entries,
    count(DISTINCT swimmer_id) AS swimmers,
    coalesce(sum(points), 0)::BIGINT AS total_points,
    count(*) FILTER (position_result IN ('DNF', 'DSQ')) AS dnf_dsq
FROM (SELECT *, unnest(range(8))::INTEGER AS totalled_over FROM v_race_results)
GROUP BY 1, 2, 3, 4
