WITH earlier AS (
    SELECT chain.club_id, chain.revision, entity, record_key, fields AS old_fields
    FROM revision_chain chain
    JOIN keyed_records r ON r.club_id = chain.club_id AND r.revision = chain.previous
), later AS (
    SELECT club_id, revision, entity, record_key, fields AS new_fields
    FROM revision_chain JOIN keyed_records USING (club_id, revision)
    WHERE previous IS NOT NULL
)
SELECT
    club_id, revision, entity, record_key,
    CASE WHEN old_fields IS NULL THEN 'added'
         WHEN new_fields IS NULL THEN 'removed'
         ELSE 'changed' END AS change_type,
    old_fields, new_fields
FROM earlier
FULL JOIN later USING (club_id, revision, entity, record_key)
WHERE old_fields IS DISTINCT FROM new_fields
