WITH entered AS (
    SELECT meet_event_id, swimmer_id, division_id, (
        SELECT min(time_seconds) FROM valid_swims swim
        WHERE swim.swimmer_id = audit.swimmer_id AND swim.event_type_id = event.event_type_id
          AND swim.meet_date < event.meet_date
    ) AS entry_time
    FROM v_nomination_audit audit
    JOIN scheduled_events event USING (meet_event_id)
    JOIN swimmers USING (swimmer_id)
    WHERE starts_with(status, 'Nominated')
)
SELECT
    *,
    (row_number() OVER seeding + 7) // 8 AS heat,
    [4, 5, 3, 6, 2, 7, 1, 8][(row_number() OVER seeding - 1) % 8 + 1] AS lane_number
FROM entered
WINDOW seeding AS (
    PARTITION BY meet_event_id, division_id ORDER BY entry_time NULLS LAST, swimmer_id
)
