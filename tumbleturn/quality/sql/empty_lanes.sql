SELECT count(*) - count(swimmer_id) AS empty_lanes FROM null_out_duplicates
