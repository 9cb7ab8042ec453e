WITH daily AS (
    SELECT DISTINCT ON (division_id, event_type_id, meet_date)
        division_id, event_type_id, meet_date, swimmer_id, time_seconds AS record_time
    FROM valid_swims
    ORDER BY time_seconds, source_row
)
SELECT
    *, lag(record_time) OVER history AS previous_record, lead(meet_date) OVER history AS broken_on
FROM daily
WHERE NOT EXISTS (
    SELECT 1 FROM daily earlier
    WHERE earlier.division_id = daily.division_id AND earlier.event_type_id = daily.event_type_id
      AND earlier.meet_date < daily.meet_date AND earlier.record_time <= daily.record_time
)
WINDOW history AS (PARTITION BY division_id, event_type_id ORDER BY meet_date)
