-- Where the workbook template keeps each entity.
SELECT entity, sheet, first_row, string_split(field_list, ' ') AS field_names
FROM (VALUES
    ('officials', 'Official_done', 3,
        'official_id first_name last_name employee_start_date active_status'),
    ('coaches', 'Coach_done', 2, 'coach_id first_name last_name employee_start_date'),
    ('role_types', 'RoleType_done', 2, 'role_type_id role_title role_description number_required'),
    ('meets', 'RacemeetInstance_Done', 2, 'meet_id week_of_competition meet_date start_time'),
    ('event_types', 'EventType_done', 2,
        'event_type_id event_description stroke_type distance_per_leg number_of_legs '
        || 'individual_or_medley'),
    ('lane_types', 'LaneType_done', 2, 'lane_type_id lane_number'),
    ('result_types', 'ResultType_done', 2, 'result_type_id position_result points'),
    ('divisions', 'Division_done', 2, 'division_id age gender coach_id'),
    ('swimmers', 'Swimmer_done', 2, 'swimmer_id first_name last_name dob age gender division_id'),
    ('meet_events', 'RacemeetEventInstance_done', 2,
        'meet_event_id start_time meet_id event_type_id'),
    ('races', 'RaceInstance_done', 2, 'race_id start_time pool_location division_id meet_event_id'),
    ('race_lanes', 'RaceLaneInstance', 4,
        'race_lane_id time_taken race_id lane_type_id swimmer_id result_type_id'),
    ('official_roles', 'OfficialRacemeetRoleInstance_do', 2, 'official_id meet_id role_type_id'),
    ('nominations', 'NominationInstance', 2,
        'nomination_id date_nominated meet_event_id swimmer_id')
) layout(entity, sheet, first_row, field_list)
