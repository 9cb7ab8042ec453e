SELECT
    own.division_label, stroke_type, count(*) AS entries,
    count(*) FILTER (entry.division_id <> own.division_id) AS as_visitor,
    sum(points)::BIGINT AS points
FROM v_race_results entry
JOIN v_swimmer_dim own USING (swimmer_id)
GROUP BY ALL
