WITH keyed_in (table_name, source_row, occasion, raw_id, swimmer_id) AS (
    SELECT 'race_lanes', source_row, race_id, swimmer_id, swimmer_id FROM race_lanes
    UNION ALL
    SELECT 'nominations', source_row, meet_event_id, raw_id, swimmer_id FROM normalised_nominations
), compared AS (
    SELECT DISTINCT
        *,
        count(*) OVER (PARTITION BY table_name, source_row) AS copies,
        min(source_row) OVER (PARTITION BY table_name, occasion, swimmer_id) AS kept
    FROM keyed_in
)
SELECT
    table_name, source_row, 'copies_removed' AS fix, raw_id AS raw_swimmer_id,
    NULL::BIGINT AS kept_source_row
FROM compared WHERE copies > 1
UNION ALL
SELECT table_name, source_row, 'id_normalised', raw_id, NULL
FROM compared WHERE raw_id <> swimmer_id
UNION ALL
SELECT table_name, source_row, 'swimmer_nulled', raw_id, kept
FROM compared WHERE table_name = 'race_lanes' AND swimmer_id IS NOT NULL AND kept < source_row
UNION ALL
SELECT table_name, source_row, 'nomination_dropped', raw_id, kept
FROM compared WHERE table_name = 'nominations' AND kept < source_row
