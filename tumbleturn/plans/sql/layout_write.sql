WITH held AS (
    SELECT
        'race_lanes' AS table_name,
        unnest(['swimmer_id', 'race_id', 'result_type_id']) AS key_column,
        unnest([list(swimmer_id), list(race_id), list(result_type_id)]) AS ids
    FROM race_lanes
    UNION ALL SELECT 'nominations',
        unnest(['swimmer_id', 'meet_event_id']), unnest([list(swimmer_id), list(meet_event_id)])
    FROM nominations
    UNION ALL SELECT 'races',
        unnest(['meet_event_id', 'division_id']), unnest([list(meet_event_id), list(division_id)])
    FROM races
    UNION ALL SELECT 'meet_events',
        unnest(['meet_id', 'event_type_id']), unnest([list(meet_id), list(event_type_id)])
    FROM meet_events
    UNION ALL SELECT 'swimmers', 'division_id', list(division_id) FROM swimmers
)
SELECT
    table_name, key_column,
    ifnull(len(ids), 0) AS row_count,
    row_count - ifnull(list_count(ids), 0) AS null_rows,
    ifnull(list_unique(ids), 0)::BIGINT AS distinct_keys,
    ifnull(list_max(map_values(list_aggregate(ids, 'histogram'))), 0)::BIGINT AS largest_key_rows
FROM held
