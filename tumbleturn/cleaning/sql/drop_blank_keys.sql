SELECT club_id, revision, entity, source_row, cells
FROM sheet_rows
JOIN sheet_layouts USING (sheet)
WHERE source_row >= first_row AND coalesce(cells[1], '') NOT IN ('', '0')
