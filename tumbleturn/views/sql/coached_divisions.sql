-- Each division whose coach is known.
SELECT
    division_id, concat(age, if(gender = 'M', 'M', 'F')) AS division_label,
    coach_id, concat(first_name, ' ', last_name) AS coach_name
FROM divisions
JOIN coaches USING (coach_id)
