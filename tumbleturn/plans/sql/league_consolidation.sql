WITH league_records AS (
    SELECT
        club_id, entity, fields, field_names, fields[1] AS local_id,
        CASE entity
            WHEN 'event_types' THEN array_to_string(fields[3:6], '/')
            WHEN 'result_types' THEN fields[3] || '/' || fields[2]
            ELSE club_id || '/' || fields[1]
        END AS league_id
    FROM published_records JOIN sheet_layouts USING (entity)
    WHERE entity NOT IN ('officials', 'role_types', 'lane_types', 'official_roles')
), referred AS (
    SELECT parent.entity, parent.league_id, count(*) AS referring_rows
    FROM (
        SELECT club_id, unnest(field_names[2:]) AS field, unnest(fields[2:]) AS id
        FROM league_records
    ) child
    JOIN league_records parent
        ON parent.club_id = child.club_id AND parent.field_names[1] = field AND parent.local_id = id
    GROUP BY ALL
)
SELECT
    club_id, entity, local_id, league_id,
    count(*) OVER (PARTITION BY entity, league_id) AS sharing,
    ifnull(referring_rows, 0) AS referring_rows
FROM league_records LEFT JOIN referred USING (entity, league_id)
