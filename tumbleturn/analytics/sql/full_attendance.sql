SELECT
    division_id, division_label, count(*) AS fully_committed_swimmers,
    string_agg(swimmer_name, ', ' ORDER BY swimmer_name) AS swimmer_names
FROM (
    SELECT division_id, division_label, swimmer_id, swimmer_name
    FROM v_race_results
    GROUP BY ALL
    HAVING count(DISTINCT week) = 4
)
GROUP BY ALL
