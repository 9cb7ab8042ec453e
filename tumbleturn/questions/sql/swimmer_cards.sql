SELECT
    *, concat(first_name, ' ', last_name) AS printed_name, year(dob)::INTEGER AS birth_year,
    'swimmer' AS role
FROM swimmers
