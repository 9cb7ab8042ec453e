WITH combinations AS (
    SELECT *, 'lane_number' AS rule_name, [fields[2]] AS held
    FROM extract_entities WHERE entity = 'lane_types'
    UNION ALL SELECT *, 'race_lane', [fields[3], fields[4]]
    FROM extract_entities WHERE entity = 'race_lanes'
    UNION ALL SELECT *, 'race_swimmer', [fields[3], fields[5]]
    FROM extract_entities WHERE entity = 'race_lanes'
    UNION ALL SELECT *, 'swimmer_event', [fields[4], fields[3]]
    FROM extract_entities WHERE entity = 'nominations'
)
SELECT
    club_id, revision, rule_name, array_to_string(held, '|') AS key_value,
    count(*) AS records, min(source_row) AS first_row
FROM combinations
WHERE list_count(held) = len(held)
GROUP BY club_id, revision, rule_name, held
HAVING count(*) > 1
