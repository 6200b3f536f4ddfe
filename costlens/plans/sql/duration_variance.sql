SELECT job_name, var_samp(s) AS variance, min(s) AS min_duration, max(s) AS max_duration,
       avg(s) AS avg_duration, quantile_cont(s, 0.25) AS q1_duration,
       quantile_cont(s, 0.5) AS median_duration, quantile_cont(s, 0.75) AS q3_duration
FROM (SELECT job_name, execution_duration / 1000.0 AS s FROM runs_e
      WHERE result_state = 'SUCCESS' AND usage_date BETWEEN DATE '2024-02-01' AND DATE '2024-04-30')
GROUP BY job_name
ORDER BY round(var_samp(s), 6) DESC NULLS LAST, job_name ASC
LIMIT 10
