SELECT swimmer_id, division_id, division_label, coach_name
FROM swimmers
LEFT JOIN coached_divisions USING (division_id)
