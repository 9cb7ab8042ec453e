SELECT c.* EXCLUDE (content), p.entity AS parent, c.content AS bad_value
FROM clean_fields c
JOIN sheet_layouts p
  ON p.field_names[1] = c.field AND p.entity NOT IN (c.entity, 'official_roles')
WHERE c.content IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM extract_entities e
      WHERE e.club_id = c.club_id AND e.revision = c.revision
        AND e.entity = p.entity AND e.fields[1] = c.content
  )
