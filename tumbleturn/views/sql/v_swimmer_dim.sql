SELECT
    swimmer_id, first_name, last_name, concat(first_name, ' ', last_name) AS swimmer_name,
    dob, age, gender, coached_divisions.*
FROM swimmers
JOIN coached_divisions USING (division_id)
