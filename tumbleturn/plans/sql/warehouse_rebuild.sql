SELECT
    club_id, revision,
    CASE WHEN published THEN 'published' WHEN sound THEN 'superseded' ELSE 'refused' END AS status,
    violations,
    count(entity) AS rows_loaded,
    count(fields[5]) FILTER (entity = 'race_lanes') AS entries
FROM sound_workbooks
LEFT JOIN published_records USING (club_id, revision)
GROUP BY ALL
