SELECT
    event_description, stroke_type, count(*) AS total_lane_slots, count(swimmer_id) AS lanes_used,
    ((2000 * lanes_used + total_lane_slots) // (2 * total_lane_slots)) / 10 AS utilisation_pct
FROM null_out_duplicates
JOIN races USING (race_id)
JOIN meet_events USING (meet_event_id)
JOIN event_types USING (event_type_id)
GROUP BY 1, 2
