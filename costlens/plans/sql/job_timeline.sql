SELECT r.job_id, r.job_name, r.usage_date, t.num_runs, date_trunc('minute', r.usage_ts) AS usage_minute,
       r.result_state, avg(r.execution_duration / 1000.0) AS duration_secs
FROM runs_e r
JOIN (SELECT job_id, count(*) AS n, count(DISTINCT run_id) AS num_runs FROM runs_e
      WHERE usage_date BETWEEN DATE '2024-02-01' AND DATE '2024-04-30'
      GROUP BY job_id ORDER BY n DESC, job_id ASC LIMIT 50) t ON t.job_id = r.job_id
WHERE r.usage_date BETWEEN DATE '2024-02-01' AND DATE '2024-04-30'
GROUP BY ALL
