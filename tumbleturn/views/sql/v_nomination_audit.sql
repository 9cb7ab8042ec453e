WITH nominated AS (
    SELECT DISTINCT swimmer_id, meet_event_id, true AS signed_up FROM normalised_nominations
), raced AS (
    SELECT DISTINCT swimmer_id, meet_event_id, true AS took_lane
    FROM race_lanes JOIN races USING (race_id)
)
SELECT
    swimmer_id, swimmer_name, division_label, meet_event_id, event_description, week,
    CASE WHEN signed_up AND took_lane THEN 'Nominated and raced'
         WHEN signed_up THEN 'Nominated but did not race'
         ELSE 'Raced but did not nominate' END AS status
FROM nominated
FULL JOIN raced USING (swimmer_id, meet_event_id)
JOIN v_swimmer_dim USING (swimmer_id)
JOIN scheduled_events USING (meet_event_id)
