WITH seen AS (
    SELECT club_id, revision, entity, if(source_row < first_row, 'header', 'data') AS stage
    FROM sheet_rows JOIN sheet_layouts USING (sheet)
    UNION ALL SELECT club_id, revision, entity, 'record' FROM drop_blank_keys
    UNION ALL SELECT club_id, revision, entity, 'clean' FROM extract_entities
    UNION ALL SELECT club_id, revision, unnest((SELECT list(entity) FROM sheet_layouts)), 'listed'
    FROM (SELECT DISTINCT club_id, revision FROM sheet_rows)
)
SELECT
    club_id, revision, entity,
    count(*) FILTER (stage IN ('header', 'data')) AS source_rows,
    count(*) FILTER (stage = 'header') AS header_rows,
    count(*) FILTER (stage = 'data') - count(*) FILTER (stage = 'record') AS filler_rows,
    count(*) FILTER (stage = 'record') - count(*) FILTER (stage = 'clean') AS duplicates_dropped,
    count(*) FILTER (stage = 'clean') AS clean_rows
FROM seen
GROUP BY ALL
