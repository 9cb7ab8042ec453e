SELECT
    event_type_id, division_label,
    ((sum(ms) + 5 * count(*)) // (10 * count(*))) / 100 AS mean_hundredths,
    ((sum(ms) + 50 * count(*)) // (100 * count(*))) / 10 AS mean_tenths
FROM (SELECT *, round(time_seconds * 1000)::BIGINT AS ms FROM valid_swims)
GROUP BY ALL
