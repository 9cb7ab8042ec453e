-- Each event whose meet and event type are known.
SELECT
    meet_event_id, event_type_id, stroke_type, event_description,
    distance_per_leg::BIGINT * number_of_legs AS total_distance_m,
    meet_id, week_of_competition AS week, meet_date
FROM meet_events
JOIN meets USING (meet_id)
JOIN event_types USING (event_type_id)
