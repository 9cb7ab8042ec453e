SELECT *
FROM (SELECT meet_event_id, count(*) AS nominations FROM nominations GROUP BY ALL)
FULL JOIN (SELECT meet_event_id, count(*) AS heats FROM races GROUP BY ALL) USING (meet_event_id)
WHERE meet_event_id IS NOT NULL
