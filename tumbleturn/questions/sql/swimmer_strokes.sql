SELECT swimmer_id, string_agg(DISTINCT stroke_type, ', ' ORDER BY stroke_type) AS strokes
FROM v_race_results
GROUP BY ALL
