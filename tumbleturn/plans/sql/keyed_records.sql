-- The first clean record of each key in each workbook.
SELECT DISTINCT ON (club_id, revision, entity, record_key)
    club_id, revision, entity,
    if(entity = 'official_roles', concat(fields[1], '|', fields[2]), fields[1]) AS record_key,
    source_row, fields
FROM extract_entities
ORDER BY source_row
