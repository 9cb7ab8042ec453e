SELECT DISTINCT source_row, nomination_id, date_nominated, meet_event_id, swimmer_id
FROM normalised_nominations
QUALIFY source_row = min(source_row) OVER (PARTITION BY swimmer_id, meet_event_id)
