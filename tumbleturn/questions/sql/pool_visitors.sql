SELECT pool_location, count(DISTINCT swimmer_id) AS swimmers FROM v_race_results GROUP BY ALL
