SELECT
    *,
    rank() OVER (field ORDER BY best_time) AS league_rank,
    count(*) OVER field AS field_size,
    min(best_time) OVER field AS leader_time
FROM (
    SELECT swimmer_id, event_type_id, swimmer_age, swimmer_gender, min(time_seconds) AS best_time
    FROM valid_swims
    GROUP BY ALL
)
WINDOW field AS (PARTITION BY event_type_id, swimmer_age, swimmer_gender)
