-- Each workbook with its club's next lower and highest revision.
SELECT
    *,
    lag(revision) OVER (PARTITION BY club_id ORDER BY revision) AS previous,
    max(revision) OVER (PARTITION BY club_id) AS highest
FROM (SELECT DISTINCT club_id, revision FROM sheet_rows)
