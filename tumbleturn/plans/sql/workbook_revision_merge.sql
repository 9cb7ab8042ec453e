WITH lanes AS (
    SELECT club_id, revision, previous, highest, record_key AS race_lane_id, {
        time_taken: float_value, race_id: fields[3], lane_type_id: fields[4],
        swimmer_id: fields[5], result_type_id: fields[6]
    } AS content
    FROM keyed_records
    JOIN coerce_floats USING (club_id, revision, entity, source_row)
    JOIN revision_chain USING (club_id, revision)
), history AS (
    SELECT
        now.club_id, now.race_lane_id,
        max(now.revision) FILTER (was.revision IS NULL) AS inserted_in,
        max(now.revision) FILTER (was.content IS DISTINCT FROM now.content) AS changed_in
    FROM lanes now
    LEFT JOIN lanes was
      ON was.club_id = now.club_id AND was.race_lane_id = now.race_lane_id
     AND was.revision = now.previous
    GROUP BY ALL
)
SELECT club_id, race_lane_id, content.*, inserted_in, changed_in
FROM lanes
JOIN history USING (club_id, race_lane_id)
WHERE revision = highest
