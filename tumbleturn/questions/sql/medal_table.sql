SELECT
    swimmer_id,
    count(*) FILTER (position_result = '1st') AS gold,
    count(*) FILTER (position_result = '2nd') AS silver,
    count(*) FILTER (position_result = '3rd') AS bronze
FROM v_race_results
GROUP BY ALL
