SELECT race_id, count(*) AS lanes, count(swimmer_id) AS swimmers
FROM null_out_duplicates
GROUP BY race_id
