SELECT
    a.swimmer_id AS swimmer_a, b.swimmer_id AS swimmer_b, count(*) AS meetings,
    count(*) FILTER (a.time_seconds < b.time_seconds) AS wins_a,
    count(*) FILTER (a.time_seconds > b.time_seconds) AS wins_b,
    count(*) FILTER (a.time_seconds = b.time_seconds) AS dead_heats,
    max(a.meet_date) AS last_met
FROM valid_swims a
JOIN valid_swims b ON a.race_id = b.race_id AND a.swimmer_id < b.swimmer_id
GROUP BY ALL
