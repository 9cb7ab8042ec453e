SELECT club_id, revision, entity, source_row, field, int_value AS bad_value
FROM coerce_ints
WHERE NOT CASE field
    WHEN 'week_of_competition' THEN int_value BETWEEN 1 AND 52
    WHEN 'lane_number' THEN int_value BETWEEN 1 AND 8
    WHEN 'age' THEN int_value BETWEEN 5 AND 20
    WHEN 'points' THEN int_value >= 0
    ELSE int_value >= 1
END
