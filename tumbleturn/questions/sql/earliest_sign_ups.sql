SELECT * FROM dedupe_keep_first ORDER BY date_nominated NULLS LAST, source_row LIMIT 20
