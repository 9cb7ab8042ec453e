WITH placed AS (
    SELECT
        source_row, race_id, swimmer_id,
        list_position(['1st', '2nd', '3rd', '4th', '5th', '6th', '7th', '8th'], position_result)
            AS place,
        time_seconds
    FROM timed_swims
)
SELECT own.*, count(*) AS faster_behind, min(other.time_seconds) AS fastest_behind
FROM placed own
JOIN placed other ON other.race_id = own.race_id
WHERE other.time_seconds < own.time_seconds AND other.place > own.place
GROUP BY ALL
