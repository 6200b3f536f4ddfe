SELECT attempt_number, count(*) AS runs, ln(count(*)) AS log_runs,
       avg(execution_duration / 1000.0) AS execution_duration_secs,
       avg(setup_duration / 1000.0) AS setup_duration_secs,
       avg(cleanup_duration / 1000.0) AS cleanup_duration_secs
FROM tasks_x WHERE attempt_number > 0 GROUP BY 1
