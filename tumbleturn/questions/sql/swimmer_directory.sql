SELECT division_id, age, concat(first_name, ' ', last_name) AS swimmer_name, swimmer_id
FROM swimmers
ORDER BY division_id, age DESC NULLS LAST, last_name, first_name, swimmer_id
