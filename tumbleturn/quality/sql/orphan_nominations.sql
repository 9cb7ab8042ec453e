SELECT count(*) AS orphan_nominations FROM dedupe_keep_first ANTI JOIN swimmers USING (swimmer_id)
