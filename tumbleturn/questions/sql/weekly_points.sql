SELECT division_id, week, sum(points)::BIGINT AS points FROM v_race_results GROUP BY ALL
