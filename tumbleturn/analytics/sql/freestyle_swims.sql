SELECT *, round(time_seconds * 1000)::BIGINT AS ms FROM timed_swims WHERE stroke_type = 'freestyle'
