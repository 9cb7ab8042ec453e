SELECT concat(first_name, ' ', last_name) AS name, 'swimmer' AS role FROM swimmers
UNION ALL
SELECT concat(first_name, ' ', last_name), 'coach' FROM coaches
