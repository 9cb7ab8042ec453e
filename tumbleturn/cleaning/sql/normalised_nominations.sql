-- Every nomination row with its swimmer id as typed and in the register's spelling.
SELECT
    source_row, nomination_id, date_nominated, meet_event_id, raw_id,
    CASE WHEN regexp_full_match(bare, 'swmr[0-9]+')
         THEN 'swmr' || repeat('0', greatest(2 - length(digits), 0)) || digits
         ELSE bare END AS swimmer_id
FROM (
    SELECT
        * RENAME (swimmer_id AS raw_id),
        regexp_replace(swimmer_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bare,
        ltrim(substr(bare, 5), '0') AS digits
    FROM nominations
)
