SELECT DISTINCT division_id, pool_location FROM races
