SELECT source_row, ifnull(position_result, 'pending') AS outcome, ifnull(points, 0) AS points
FROM v_race_results
