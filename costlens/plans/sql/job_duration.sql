SELECT * FROM job_duration_x
