SELECT
    division_id, age, gender, first_name || ' ' || last_name AS coach,
    (SELECT count(*) FROM swimmers s WHERE s.division_id = divisions.division_id) AS swimmers
FROM divisions
JOIN coaches USING (coach_id)
