SELECT
    club_id, revision, entity, source_row, field, raw_value,
    if(recognised, left(bare, 10), raw_value) AS clean_value,
    recognised
FROM (
    SELECT
        *,
        bare IS NOT NULL
            AND regexp_full_match(bare, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2})?')
            AND try_cast(left(bare, 10) AS DATE) IS NOT NULL
            AND NOT starts_with(bare, '0000') AS recognised
    FROM record_cells
    WHERE field IN ('employee_start_date', 'meet_date', 'dob', 'date_nominated')
)
