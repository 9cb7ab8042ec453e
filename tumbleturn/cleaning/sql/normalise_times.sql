WITH start_times AS (
    SELECT 'meets' AS table_name, meet_id AS record_id, start_time AS raw_value FROM meets
    UNION ALL SELECT 'meet_events', meet_event_id, start_time FROM meet_events
    UNION ALL SELECT 'races', race_id, start_time FROM races
), parsed AS (
    SELECT
        *,
        regexp_replace(raw_value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bare,
        CASE WHEN regexp_full_match(bare, '([01]?\d|2[0-3])(:[0-5]\d){1,2}')
             THEN try_strptime(bare, ['%H:%M', '%H:%M:%S'])
             WHEN regexp_full_match(bare, '\d\d?(:[0-5]\d){1,2} [AaPp][Mm]')
             THEN try_strptime(upper(bare), ['%I:%M %p', '%I:%M:%S %p'])
             WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}')
             THEN try_strptime(bare, '%Y-%m-%d %H:%M:%S') END AS moment
    FROM start_times
)
SELECT
    table_name, record_id, raw_value,
    coalesce(strftime(moment, '%H:%M:%S'), raw_value) AS clean_value,
    moment IS NOT NULL AS recognised
FROM parsed
