-- One row per record and field, with the cell as it stands and as trimmed.
SELECT
    club_id, revision, entity, source_row, position,
    field_names[position] AS field,
    nullif(cells[position], '') AS raw_value,
    regexp_replace(raw_value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bare
FROM (
    SELECT *, generate_subscripts(field_names, 1) AS position
    FROM drop_blank_keys
    JOIN sheet_layouts USING (entity)
)
