WITH peaks AS (
    SELECT division_id, max(points) AS peak FROM weekly_points GROUP BY ALL
)
SELECT week, count(*) AS divisions
FROM weekly_points
JOIN peaks USING (division_id)
WHERE points IS NOT DISTINCT FROM peak
GROUP BY ALL
