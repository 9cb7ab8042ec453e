SELECT
    event_type_id, division_label, (row_number() OVER fastest_first)::INTEGER AS place,
    swimmer_id, time_seconds, source_row
FROM valid_swims
WINDOW fastest_first AS (
    PARTITION BY event_type_id, division_label ORDER BY time_seconds, source_row
)
QUALIFY place <= 3
