-- Every workbook in sheet_rows, whether it is fit to load, and whether it is the one to publish.
WITH findings AS (
    SELECT club_id, revision FROM check_not_null
    UNION ALL SELECT club_id, revision FROM check_primary_key
    UNION ALL SELECT club_id, revision FROM check_unique
    UNION ALL SELECT club_id, revision FROM check_enum
    UNION ALL SELECT club_id, revision FROM check_range
    UNION ALL SELECT club_id, revision FROM check_foreign_keys
), assessed AS (
    SELECT
        club_id, revision, ifnull(found, 0) AS violations,
        sheets = 14 AND found IS NULL AND junk IS NULL AS sound
    FROM (
        SELECT club_id, revision, count(DISTINCT entity) AS sheets
        FROM sheet_rows LEFT JOIN sheet_layouts USING (sheet)
        GROUP BY ALL
    )
    LEFT JOIN (SELECT *, count(*) AS found FROM findings GROUP BY ALL) USING (club_id, revision)
    LEFT JOIN (
        SELECT DISTINCT club_id, revision, true AS junk FROM coerce_numbers WHERE status = 'junk'
    ) USING (club_id, revision)
)
SELECT *, sound AND revision = max(revision) OVER (PARTITION BY club_id, sound) AS published
FROM assessed
