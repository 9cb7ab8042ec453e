-- The records of each club's highest sound revision.
SELECT extract_entities.*
FROM extract_entities
JOIN sound_workbooks USING (club_id, revision)
WHERE published
