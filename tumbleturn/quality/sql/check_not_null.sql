SELECT club_id, revision, entity, source_row, field
FROM clean_fields
WHERE content IS NULL
  AND field NOT IN ('role_description', 'time_taken')
  AND NOT (entity = 'race_lanes' AND field IN ('swimmer_id', 'result_type_id'))
