-- DuckDB's edit distance counts bytes, so single edits are spelled out in code points.
WITH people AS (
    SELECT swimmer_id, dob, gender, division_id, lower(
        regexp_replace(first_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') || ' '
        || regexp_replace(last_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    ) AS name
    FROM swimmers
), shortened AS (
    SELECT *, [left(name, i) || substr(name, i + 2) FOR i IN range(length(name))] AS cuts
    FROM people
)
SELECT
    a.swimmer_id AS swimmer_a, b.swimmer_id AS swimmer_b,
    (a.name <> b.name)::INTEGER AS name_edits, a.division_id = b.division_id AS same_division
FROM shortened a
JOIN shortened b ON a.dob = b.dob AND a.gender = b.gender AND a.swimmer_id < b.swimmer_id
WHERE list_contains(a.cuts, b.name)
   OR list_contains(b.cuts, a.name)
   OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.cuts, b.cuts)])
