SELECT * FROM race_occupancy WHERE lanes > 8
