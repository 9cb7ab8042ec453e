WITH latest AS (
    SELECT DISTINCT ON (club_id, entity, fields[:if(entity = 'official_roles', 2, 1)]) *
    FROM extract_entities
    SEMI JOIN (
        SELECT club_id, max(revision) AS revision FROM sheet_rows GROUP BY club_id
    ) USING (club_id, revision)
    ORDER BY source_row
), roles AS (
    SELECT club_id, fields[1] AS role_type_id, int_value AS number_required
    FROM latest JOIN coerce_ints USING (club_id, revision, entity, source_row)
    WHERE entity = 'role_types'
)
SELECT
    meet.club_id, meet.fields[1] AS meet_id, role_type_id, number_required,
    count(duty.entity) AS assigned,
    count(*) FILTER (official.fields[5] = 'ACTIVE') AS active,
    number_required - active AS shortfall
FROM (FROM latest WHERE entity = 'meets') meet
JOIN roles ON roles.club_id = meet.club_id
LEFT JOIN (FROM latest WHERE entity = 'official_roles') duty
  ON duty.club_id = meet.club_id
 AND duty.fields[2] = meet.fields[1] AND duty.fields[3] = role_type_id
LEFT JOIN (FROM latest WHERE entity = 'officials') official
  ON official.club_id = duty.club_id AND official.fields[1] = duty.fields[1]
GROUP BY 1, 2, 3, 4
HAVING shortfall > 0
