SELECT id, start_time, usage_date AS day_date, result_state, job_name FROM runs_e
