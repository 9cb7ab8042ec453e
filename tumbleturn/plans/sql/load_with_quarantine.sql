SELECT * FROM (
    SELECT 'race_lanes' AS table_name, source_row, race_lane_id AS record_id, CASE
        WHEN (race_id IN (SELECT race_id FROM races)) IS NOT TRUE THEN 'unknown_race'
        WHEN (lane_number BETWEEN 1 AND 8) IS NOT TRUE THEN 'bad_lane'
        WHEN swimmer_id IS NOT NULL AND swimmer_id NOT IN (SELECT swimmer_id FROM swimmers)
            THEN 'unknown_swimmer'
        WHEN result_type_id IS NOT NULL
            AND result_type_id NOT IN (SELECT result_type_id FROM result_types)
            THEN 'unknown_result'
        WHEN source_row > min(source_row) OVER (PARTITION BY race_lane_id) THEN 'repeated_id'
        WHEN source_row > min(source_row) OVER (PARTITION BY race_id, lane_number) THEN 'lane_taken'
    END AS reason
    FROM null_out_duplicates
    UNION ALL
    SELECT 'nominations', source_row, nomination_id, CASE
        WHEN (meet_event_id IN (SELECT meet_event_id FROM meet_events)) IS NOT TRUE
            THEN 'unknown_event'
        WHEN (swimmer_id IN (SELECT swimmer_id FROM swimmers)) IS NOT TRUE THEN 'unknown_swimmer'
        WHEN date_nominated IS NULL THEN 'no_date'
        WHEN source_row > min(source_row) OVER (PARTITION BY nomination_id) THEN 'repeated_id'
    END
    FROM dedupe_keep_first
)
WHERE reason IS NOT NULL
