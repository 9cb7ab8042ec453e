SELECT *, CASE WHEN check_name SIMILAR TO 'orphan_.*|.*_mismatches' THEN n = 0 END AS passed
FROM (
    SELECT 'rows:race_lanes' AS check_name, count(*) AS n FROM null_out_duplicates
    UNION ALL SELECT 'rows:nominations', count(*) FROM dedupe_keep_first
    UNION ALL SELECT 'rows:races', count(*) FROM races
    UNION ALL SELECT 'rows:meet_events', count(*) FROM meet_events
    UNION ALL SELECT 'rows:meets', count(*) FROM meets
    UNION ALL SELECT 'rows:swimmers', count(*) FROM swimmers
    UNION ALL SELECT 'rows:divisions', count(*) FROM divisions
    UNION ALL SELECT 'rows:coaches', count(*) FROM coaches
    UNION ALL SELECT 'rows:event_types', count(*) FROM event_types
    UNION ALL SELECT 'rows:result_types', count(*) FROM result_types
    UNION ALL SELECT 'orphan_swimmers', * FROM orphan_swimmers
    UNION ALL SELECT 'orphan_nominations', * FROM orphan_nominations
    UNION ALL SELECT 'empty_lanes', * FROM empty_lanes
    UNION ALL SELECT 'raced_without_nominating', count(*) FROM raced_without_nominating
    UNION ALL SELECT 'swimmer_division_mismatches', count(*) FROM swimmer_division_mismatches
)
