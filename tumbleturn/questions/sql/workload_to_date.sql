SELECT DISTINCT
    swimmer_id, week, stroke_type,
    count(*) OVER (PARTITION BY swimmer_id, week, stroke_type) AS entries,
    count(*) OVER (PARTITION BY swimmer_id ORDER BY week) AS entries_to_date
FROM v_race_results
