SELECT * FROM creator_duration_x
