SELECT nominations.*, meet_date
FROM nominations
JOIN scheduled_events USING (meet_event_id)
WHERE date_nominated > meet_date
