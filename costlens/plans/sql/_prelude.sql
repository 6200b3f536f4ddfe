-- Shared CTEs for the DuckDB reference statements (the loader puts them after WITH).
-- Money is carried as exact integers: *_u4 has 4 decimals, *_u8 8, *_u12 12, *_u16 16.
pages_ok AS (
  SELECT nullif(regexp_extract(source_url, '^https://ws-([0-9]+)', 1), '') AS workspace_id,
         fetched_at, body,
         regexp_extract(source_url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path
  FROM api_pages
  WHERE status_code = 200 AND json_valid(body)
),
run_copies AS (
  SELECT p.workspace_id, p.fetched_at, r.rec, CAST(r.rec->>'run_id' AS BIGINT) AS run_id
  FROM pages_ok p, unnest(json_extract(p.body, '$.runs[*]')) AS r(rec)
  WHERE p.path LIKE '%/jobs/runs/list'
),
kept_runs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY workspace_id, run_id
                                 ORDER BY fetched_at DESC, CAST(rec AS VARCHAR) DESC) AS rn
    FROM run_copies WHERE run_id IS NOT NULL)
  WHERE rn = 1
),
runs_x AS (
  SELECT concat_ws('_', workspace_id, CAST(run_id AS VARCHAR)) AS id, workspace_id, run_id,
         CAST(rec->>'job_id' AS BIGINT) AS job_id,
         nullif(regexp_replace(rec->>'creator_user_name', '^\s+$', ''), '') AS creator_user_name,
         CAST(rec->>'start_time' AS BIGINT) AS start_time,
         CAST(rec->>'execution_duration' AS BIGINT) AS execution_duration,
         nullif(regexp_replace(rec->'state'->>'result_state', '^\s+$', ''), '') AS result_state,
         nullif(regexp_replace(rec->'state'->>'state_message', '^\s+$', ''), '') AS state_message,
         fetched_at AS snapshot_time
  FROM kept_runs
),
tasks_x AS (
  SELECT concat_ws('_', k.workspace_id, CAST(k.run_id AS VARCHAR), t.task->>'task_key',
                   t.task->>'attempt_number') AS task_id,
         k.workspace_id, CAST(k.rec->>'job_id' AS BIGINT) AS job_id, k.run_id,
         CAST(t.task_index AS BIGINT) AS task_index,
         nullif(regexp_replace(t.task->>'task_key', '^\s+$', ''), '') AS task_key,
         CAST(t.task->>'attempt_number' AS BIGINT) AS attempt_number,
         CAST(t.task->>'start_time' AS BIGINT) AS start_time,
         CAST(t.task->>'execution_duration' AS BIGINT) AS execution_duration,
         CAST(t.task->>'setup_duration' AS BIGINT) AS setup_duration,
         CAST(t.task->>'cleanup_duration' AS BIGINT) AS cleanup_duration,
         nullif(regexp_replace(t.task->'cluster_instance'->>'cluster_id', '^\s+$', ''), '') AS cluster_id,
         nullif(regexp_replace(t.task->'state'->>'result_state', '^\s+$', ''), '') AS result_state,
         nullif(regexp_replace(t.task->'state'->>'state_message', '^\s+$', ''), '') AS state_message
  FROM kept_runs k,
       unnest(CASE WHEN json_type(k.rec->'tasks') = 'ARRAY'
                   THEN json_extract(k.rec, '$.tasks[*]') END) WITH ORDINALITY AS t(task, task_index)
),
job_copies AS (
  SELECT p.workspace_id, p.fetched_at, r.rec, CAST(r.rec->>'job_id' AS BIGINT) AS job_id
  FROM pages_ok p, unnest(json_extract(p.body, '$.jobs[*]')) AS r(rec)
  WHERE p.path LIKE '%/jobs/list'
),
jobs_x AS (
  SELECT workspace_id, job_id, rec->'settings'->>'name' AS name FROM (
    SELECT *, row_number() OVER (PARTITION BY workspace_id, job_id
                                 ORDER BY fetched_at DESC, CAST(rec AS VARCHAR) DESC) AS rn
    FROM job_copies WHERE job_id IS NOT NULL)
  WHERE rn = 1
),
cluster_copies AS (
  SELECT p.workspace_id, p.fetched_at, r.rec, r.rec->>'cluster_id' AS cluster_id
  FROM pages_ok p, unnest(json_extract(p.body, '$.clusters[*]')) AS r(rec)
  WHERE p.path LIKE '%/clusters/list'
),
pinned_x AS (
  SELECT cluster_id,
         nullif(regexp_replace(rec->>'data_security_mode', '^\s+$', ''), '') AS data_security_mode,
         nullif(regexp_replace(rec->>'cluster_source', '^\s+$', ''), '') AS cluster_source,
         nullif(regexp_replace(rec->>'kind', '^\s+$', ''), '') AS kind,
         nullif(regexp_replace(rec->>'spark_version', '^\s+$', ''), '') AS spark_version,
         nullif(regexp_replace(rec->>'state', '^\s+$', ''), '') AS state,
         nullif(regexp_replace(rec->>'state_message', '^\s+$', ''), '') AS state_message,
         CAST(rec->'autoscale' AS VARCHAR) AS autoscale,
         CAST(rec->'init_scripts' AS VARCHAR) AS init_scripts,
         CAST(rec->>'start_time' AS BIGINT) AS start_time,
         CAST(rec->>'last_activity_time' AS BIGINT) AS last_activity_time
  FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, cluster_id
                                     ORDER BY fetched_at DESC, CAST(rec AS VARCHAR) DESC) AS rn
        FROM cluster_copies WHERE cluster_id IS NOT NULL)
  WHERE rn = 1
),
runs_e AS (
  SELECT r.*, j.name AS job_name,
         CAST(epoch_ms(r.start_time) AS DATE) AS usage_date,
         epoch_ms(r.start_time - (r.start_time % 1000)) AS usage_ts
  FROM runs_x r JOIN jobs_x j ON j.workspace_id = r.workspace_id AND j.job_id = r.job_id
),
tasks_e AS (
  SELECT t.*, j.name AS job_name,
         CASE WHEN t.attempt_number > 0 THEN 'REPEAT' ELSE 'INITIAL' END AS attempt_type,
         CAST(epoch_ms(t.start_time) AS DATE) AS usage_date,
         epoch_ms(t.start_time - (t.start_time % 1000)) AS usage_ts
  FROM tasks_x t JOIN jobs_x j ON j.workspace_id = t.workspace_id AND j.job_id = t.job_id
),
clusters_all_x AS (
  SELECT c.cluster_id, c.cluster_name, c.last_change_time,
         coalesce(p.data_security_mode, '') AS data_security_mode,
         p.cluster_source, p.kind, p.spark_version, p.state, p.state_message, p.autoscale,
         p.init_scripts, p.start_time, p.last_activity_time
  FROM (SELECT cluster_id, cluster_name, max(change_time) AS last_change_time
        FROM cluster_history GROUP BY cluster_id, cluster_name) c
  LEFT JOIN pinned_x p ON p.cluster_id = c.cluster_id
),
clusters_latest_x AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY last_activity_time DESC NULLS LAST,
                                 last_change_time DESC, cluster_name DESC) AS rn
    FROM clusters_all_x)
  WHERE rn = 1
),
rates_x AS (
  -- 0.235 discount in every month from 2020-01 to 2030-01; markup 0.65, then 0.55 from 2024-02.
  SELECT CAST(m AS DATE) AS month_date, CAST(2350 AS HUGEINT) AS discount_u4,
         CAST(CASE WHEN m < TIMESTAMP '2024-02-01' THEN 6500 ELSE 5500 END AS HUGEINT) AS markup_u4
  FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2030-01-02', INTERVAL 1 MONTH) AS t(m)
),
priced_x AS (
  SELECT u.*, p.price_start_time, CAST(p.pricing['default'] AS DOUBLE) AS est_dbu_price,
         CAST(p.pricing['default'] * 10000 AS HUGEINT) * CAST(u.usage_quantity * 10000 AS HUGEINT) AS list_u8
  FROM billing_usage u JOIN list_prices p
    ON u.cloud = p.cloud AND u.sku_name = p.sku_name AND p.price_start_time <= u.usage_start_time
   AND (p.price_end_time IS NULL OR u.usage_end_time <= p.price_end_time)
),
cost_x AS (
  SELECT p.*, p.usage_metadata.cluster_id AS cluster_id, r.month_date,
         p.list_u8 * (10000 - r.discount_u4) AS dbu_u12,
         p.list_u8 * (10000 - r.discount_u4) * r.markup_u4 AS infra_u16,
         p.list_u8 * (10000 - r.discount_u4) * (10000 + r.markup_u4) AS total_u16
  FROM priced_x p JOIN rates_x r ON r.month_date = CAST(date_trunc('month', p.usage_start_time) AS DATE)
),
run_duration_x AS (
  SELECT t.run_id, r.job_id, r.job_name, r.result_state, r.state_message,
         r.creator_user_name AS job_run_creator, t.workspace_id, w.workspace_name, t.cluster_id,
         t.usage_date, count(*) FILTER (WHERE t.attempt_number > 0) AS task_retries,
         CASE WHEN count(*) FILTER (WHERE t.attempt_number > 0) > 0 THEN 'RETRY' ELSE 'INITIAL' END AS attempt_type,
         CAST(sum(t.execution_duration) AS BIGINT) AS job_run_exec_duration
  FROM tasks_e t
  JOIN runs_e r ON r.workspace_id = t.workspace_id AND r.run_id = t.run_id
  JOIN workspaces w ON w.workspace_id = t.workspace_id
  GROUP BY ALL
),
job_duration_x AS (
  SELECT job_id, job_name, result_state, state_message, task_retries, attempt_type, job_run_creator,
         workspace_id, workspace_name, cluster_id, usage_date,
         CAST(sum(job_run_exec_duration) AS BIGINT) AS job_runs_exec_duration
  FROM run_duration_x GROUP BY ALL
),
creator_duration_x AS (
  SELECT result_state, state_message, task_retries, attempt_type, job_run_creator,
         workspace_id, workspace_name, cluster_id, usage_date,
         CAST(sum(job_run_exec_duration) AS BIGINT) AS job_creator_exec_duration
  FROM run_duration_x GROUP BY ALL
),
cluster_cost_x AS (
  SELECT c.usage_date, c.cluster_id, c.workspace_id, c.infra_u16, c.dbu_u12, c.total_u16,
         d.day_cluster_task_exec_duration, l.cluster_name,
         l.data_security_mode AS cluster_data_security_mode, l.cluster_source
  FROM (SELECT usage_date, cluster_id, workspace_id, sum(infra_u16) AS infra_u16,
               sum(dbu_u12) AS dbu_u12, sum(total_u16) AS total_u16
        FROM cost_x WHERE cluster_id IS NOT NULL GROUP BY ALL) c
  JOIN (SELECT cluster_id, usage_date, CAST(sum(execution_duration) AS BIGINT) AS day_cluster_task_exec_duration
        FROM tasks_e GROUP BY ALL) d ON d.cluster_id = c.cluster_id AND d.usage_date = c.usage_date
  JOIN clusters_latest_x l ON l.cluster_id = c.cluster_id
),
-- Half-up rounding of units x weight / denominator to 4 decimals, for a cost with 16 decimals.
job_weighted_x AS (
  SELECT j.*, c.cluster_name, c.cluster_data_security_mode, c.cluster_source,
         CASE WHEN c.day_cluster_task_exec_duration = 0 THEN NULL ELSE
           sign(c.total_u16) * ((2 * abs(c.total_u16 * j.job_runs_exec_duration)
                                 + abs(c.day_cluster_task_exec_duration) * CAST(1000000000000 AS HUGEINT))
                                // (2 * abs(c.day_cluster_task_exec_duration) * CAST(1000000000000 AS HUGEINT)))
         END AS weighted_u4,
         ((2 * j.job_runs_exec_duration + 6000) // 12000) / 10.0 AS cluster_day_exec_duration_mins
  FROM job_duration_x j JOIN cluster_cost_x c
    ON c.cluster_id = j.cluster_id AND c.usage_date = j.usage_date AND c.workspace_id = j.workspace_id
),
run_weighted_x AS (
  SELECT r.*, c.infra_u16, c.dbu_u12, c.total_u16, c.day_cluster_task_exec_duration, c.cluster_name,
         c.cluster_data_security_mode, c.cluster_source,
         ((2 * r.job_run_exec_duration + 6000) // 12000) / 10.0 AS cluster_day_exec_duration_mins,
         CASE WHEN c.day_cluster_task_exec_duration = 0 THEN NULL ELSE
           sign(c.infra_u16) * ((2 * abs(c.infra_u16 * r.job_run_exec_duration)
              + c.day_cluster_task_exec_duration * CAST(1000000000000 AS HUGEINT))
              // (2 * c.day_cluster_task_exec_duration * CAST(1000000000000 AS HUGEINT))) END AS infra_u4,
         CASE WHEN c.day_cluster_task_exec_duration = 0 THEN NULL ELSE
           sign(c.dbu_u12) * ((2 * abs(c.dbu_u12 * r.job_run_exec_duration)
              + c.day_cluster_task_exec_duration * CAST(100000000 AS HUGEINT))
              // (2 * c.day_cluster_task_exec_duration * CAST(100000000 AS HUGEINT))) END AS dbu_u4,
         CASE WHEN c.day_cluster_task_exec_duration = 0 THEN NULL ELSE
           sign(c.total_u16) * ((2 * abs(c.total_u16 * r.job_run_exec_duration)
              + c.day_cluster_task_exec_duration * CAST(1000000000000 AS HUGEINT))
              // (2 * c.day_cluster_task_exec_duration * CAST(1000000000000 AS HUGEINT))) END AS total_u4
  FROM run_duration_x r JOIN cluster_cost_x c
    ON c.cluster_id = r.cluster_id AND c.usage_date = r.usage_date AND c.workspace_id = r.workspace_id
),
creator_weighted_x AS (
  SELECT d.*, c.infra_u16, c.dbu_u12, c.total_u16, c.day_cluster_task_exec_duration, c.cluster_name,
         c.cluster_data_security_mode, c.cluster_source,
         ((2 * d.job_creator_exec_duration + 6000) // 12000) / 10.0 AS cluster_day_exec_duration_mins,
         CASE WHEN c.day_cluster_task_exec_duration = 0 THEN NULL ELSE
           sign(c.total_u16) * ((2 * abs(c.total_u16 * d.job_creator_exec_duration)
              + c.day_cluster_task_exec_duration * CAST(1000000000000 AS HUGEINT))
              // (2 * c.day_cluster_task_exec_duration * CAST(1000000000000 AS HUGEINT))) END AS weighted_u4
  FROM creator_duration_x d JOIN cluster_cost_x c
    ON c.cluster_id = d.cluster_id AND c.usage_date = d.usage_date AND c.workspace_id = d.workspace_id
),
minute_matrix_x AS (
  SELECT t.workspace_id, t.instance_id, t.node_type,
         date_trunc('minute', t.start_time) AS time_metric_minute,
         sum(t.network_received_bytes) AS network_received_bytes,
         sum(t.network_sent_bytes) AS network_sent_bytes,
         avg(t.mem_used_percent) AS mem_used_percent,
         avg(t.mem_used_percent / 100 * n.memory_mb) AS memory_mb_used,
         avg(t.cpu_user_percent) AS cpu_user_percent,
         avg(t.cpu_system_percent) AS cpu_system_percent,
         avg(t.cpu_wait_percent) AS cpu_wait_percent,
         avg(t.cpu_user_percent / 100 * n.core_count) AS cpu_user_cores_used,
         avg(t.cpu_system_percent / 100 * n.core_count) AS cpu_system_cores_used,
         avg(t.cpu_wait_percent / 100 * n.core_count) AS cpu_wait_cores_used,
         sum(n.memory_mb) AS tot_memory_mb, sum(n.core_count) AS tot_cpu_cores
  FROM node_timeline t JOIN node_types n ON n.node_type = t.node_type
  GROUP BY ALL
),
busiest_day_x AS (
  SELECT d FROM (SELECT CAST(start_time AS DATE) AS d, count(*) AS n FROM node_timeline GROUP BY 1)
  ORDER BY n DESC, d ASC LIMIT 1
)
