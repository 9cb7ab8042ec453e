SELECT count(*) AS orphan_swimmers FROM swimmers ANTI JOIN divisions USING (division_id)
