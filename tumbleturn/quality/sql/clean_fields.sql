-- One row per clean record and field.
SELECT
    club_id, revision, entity, source_row, unnest(field_names) AS field, unnest(fields) AS content
FROM extract_entities
JOIN sheet_layouts USING (entity)
