SELECT
    club_id, revision, entity, source_row, field, raw_value,
    CASE WHEN raw_value IS NULL THEN 'blank'
         WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND abs(try_cast(bare AS DOUBLE)) < 2147483648 THEN 'ok'
         ELSE 'junk' END AS status,
    CASE WHEN status = 'ok' AND field <> 'time_taken'
         THEN try_cast(trunc(try_cast(bare AS DOUBLE)) AS INTEGER) END AS int_value,
    CASE WHEN status = 'ok' AND field = 'time_taken'
         THEN try_cast(bare AS DOUBLE) END AS float_value
FROM record_cells
WHERE field IN (
    'number_required', 'week_of_competition', 'distance_per_leg', 'number_of_legs', 'lane_number',
    'points', 'age', 'time_taken'
)
