SELECT
    swimmer_id, concat(first_name, ' ', last_name) AS swimmer_name, age AS swimmer_age,
    gender AS swimmer_gender
FROM swimmers
WHERE NOT EXISTS (SELECT 1 FROM race_lanes WHERE race_lanes.swimmer_id = swimmers.swimmer_id)
