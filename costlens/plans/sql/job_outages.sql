WITH events_x AS (
  SELECT r.workspace_id, r.job_id, r.job_name, r.run_id, r.start_time, r.state_message, r.result_state = 'FAILED' AS failed,
         CAST(k.rec->>'end_time' AS BIGINT) AS end_time,
         count(*) FILTER (WHERE r.result_state = 'SUCCESS') OVER (
           PARTITION BY r.workspace_id, r.job_id ORDER BY r.start_time, r.run_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS outage
  FROM runs_e r JOIN kept_runs k ON k.workspace_id = r.workspace_id AND k.run_id = r.run_id
  WHERE r.result_state IN ('FAILED', 'SUCCESS') AND r.start_time IS NOT NULL
)
SELECT workspace_id, first(run_id ORDER BY start_time, run_id) FILTER (WHERE failed) AS first_failed_run_id, job_id, job_name,
       count(*) FILTER (WHERE failed) AS failed_runs,
       last(state_message ORDER BY start_time, run_id) FILTER (WHERE failed) AS last_message,
       min(start_time) FILTER (WHERE failed) AS started_at, max(run_id) FILTER (WHERE NOT failed) AS recovered_run_id,
       max(end_time) FILTER (WHERE NOT failed) AS recovered_at,
       max(end_time) FILTER (WHERE NOT failed) - min(start_time) FILTER (WHERE failed) AS outage_ms
FROM events_x GROUP BY workspace_id, job_id, job_name, outage
HAVING count(*) FILTER (WHERE failed) > 0
