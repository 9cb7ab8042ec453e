SELECT *, row_number() OVER (PARTITION BY swimmer_id ORDER BY meet_date) AS day_number
FROM (SELECT DISTINCT swimmer_id, meet_date FROM v_race_results)
