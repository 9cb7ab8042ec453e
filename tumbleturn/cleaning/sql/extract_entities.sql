WITH cleaned_cells AS (
    SELECT club_id, revision, entity, source_row, position, CASE
        WHEN d.recognised THEN d.clean_value
        WHEN n.status = 'ok' THEN coalesce(n.int_value::VARCHAR, bare)
        WHEN field = 'start_time' THEN coalesce(strftime(CASE
            WHEN regexp_full_match(bare, '([01]?\d|2[0-3])(:[0-5]\d){1,2}')
            THEN try_strptime(bare, ['%H:%M', '%H:%M:%S'])
            WHEN regexp_full_match(bare, '\d\d?(:[0-5]\d){1,2} [AaPp][Mm]')
            THEN try_strptime(upper(bare), ['%I:%M %p', '%I:%M:%S %p'])
            WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}')
            THEN try_strptime(bare, '%Y-%m-%d %H:%M:%S') END, '%H:%M:%S'), c.raw_value)
        WHEN (entity, field) = ('nominations', 'swimmer_id') THEN CASE
            WHEN regexp_full_match(bare, 'swmr0*\d') THEN 'swmr0' || right(bare, 1)
            WHEN regexp_full_match(bare, 'swmr\d+') THEN 'swmr' || ltrim(substr(bare, 5), '0')
            ELSE nullif(bare, '') END
        ELSE c.raw_value END AS clean_text
    FROM record_cells c
    LEFT JOIN normalise_dates d USING (club_id, revision, entity, source_row, field)
    LEFT JOIN coerce_numbers n USING (club_id, revision, entity, source_row, field)
), cleaned AS (
    SELECT club_id, revision, entity, source_row, list(clean_text ORDER BY position) AS f
    FROM cleaned_cells
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY club_id, revision, entity, f[3], if(entity = 'race_lanes', f[5], f[4])
        ORDER BY source_row
    ) AS nth
    FROM cleaned
)
SELECT
    club_id, revision, entity, source_row,
    if(entity = 'race_lanes' AND f[5] IS NOT NULL AND nth > 1, list_resize(f[:4], 6), f) AS fields
FROM numbered
WHERE entity <> 'nominations' OR nth = 1
