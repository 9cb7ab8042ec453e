SELECT
    club_id, revision, entity, array_to_string(key_fields, '|') AS key_value,
    count(*) AS records, min(source_row) AS first_row, max(source_row) AS last_row
FROM (SELECT *, fields[:if(entity = 'official_roles', 2, 1)] AS key_fields FROM extract_entities)
WHERE list_count(key_fields) = len(key_fields)
GROUP BY club_id, revision, entity, key_fields
HAVING count(*) > 1
