SELECT * FROM timed_swims WHERE time_seconds > 0
