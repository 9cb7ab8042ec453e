SELECT *
FROM dedupe_keep_first
SEMI JOIN (FROM race_lanes JOIN races USING (race_id)) USING (swimmer_id, meet_event_id)
