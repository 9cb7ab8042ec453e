SELECT pb_week, count(*) AS swimmers_with_pb_this_week
FROM (
    SELECT first(week ORDER BY time_seconds, week) AS pb_week
    FROM freestyle_swims
    GROUP BY swimmer_id
)
GROUP BY ALL
