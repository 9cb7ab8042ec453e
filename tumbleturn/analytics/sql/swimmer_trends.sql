WITH moments AS (
    SELECT
        swimmer_id, stroke_type, count(*) AS swims, avg(ms) AS mean_ms,
        count(*) * sum(w * w) - sum(w) * sum(w) AS week_spread,
        count(*) * sum(ms * ms) - sum(ms) * sum(ms) AS time_spread,
        count(*) * sum(w * ms) - sum(w) * sum(ms) AS joint_spread
    FROM (SELECT *, week::HUGEINT AS w, round(time_seconds * 1000)::HUGEINT AS ms FROM valid_swims)
    GROUP BY ALL
    HAVING count(DISTINCT week) >= 2
)
SELECT
    swimmer_id, stroke_type, swims, mean_ms / 1000 AS mean_seconds,
    sqrt(time_spread / (swims * (swims - 1))) / 1000 AS stddev_seconds,
    joint_spread / (1000 * week_spread) AS seconds_per_week,
    CASE WHEN abs(joint_spread) <= 100 * week_spread THEN 'plateauing'
         WHEN joint_spread < 0 THEN 'improving'
         ELSE 'slowing' END AS trend
FROM moments
