SELECT n.source_row, n.raw_id, n.swimmer_id, s.swimmer_id IS NOT NULL AS known
FROM normalised_nominations n
LEFT JOIN swimmers s ON s.swimmer_id = n.swimmer_id
