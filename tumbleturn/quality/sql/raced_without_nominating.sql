SELECT swimmer_id, first_name || ' ' || last_name AS swimmer_name, count(DISTINCT race_id) AS races
FROM race_lanes
ANTI JOIN normalised_nominations USING (swimmer_id)
LEFT JOIN swimmers USING (swimmer_id)
WHERE swimmer_id IS NOT NULL
GROUP BY ALL
