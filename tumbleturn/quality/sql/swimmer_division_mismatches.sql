SELECT
    swimmer_id, division_id,
    swimmers.age AS swimmer_age, swimmers.gender AS swimmer_gender,
    divisions.age AS division_age, divisions.gender AS division_gender,
    CASE WHEN swimmer_gender = division_gender THEN 'age'
         WHEN swimmer_age = division_age THEN 'gender'
         ELSE 'both' END AS mismatch
FROM swimmers
JOIN divisions USING (division_id)
WHERE (swimmer_age, swimmer_gender) <> (division_age, division_gender)
