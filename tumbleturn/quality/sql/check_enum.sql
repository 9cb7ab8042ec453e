SELECT club_id, revision, entity, source_row, field, content AS bad_value
FROM clean_fields
WHERE NOT CASE field
    WHEN 'active_status' THEN content IN ('ACTIVE', 'INACTIVE')
    WHEN 'stroke_type'
        THEN content IN ('freestyle', 'breaststroke', 'butterfly', 'backstroke', 'medley')
    WHEN 'individual_or_medley' THEN content IN ('individual', 'medley')
    WHEN 'gender' THEN content IN ('M', 'F')
END
