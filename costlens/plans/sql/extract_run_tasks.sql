SELECT concat_ws('_', k.workspace_id, CAST(k.run_id AS VARCHAR), t.task->>'task_key', t.task->>'attempt_number') AS task_id,
       k.workspace_id,
       TRY_CAST(k.rec->>'job_id' AS BIGINT) AS job_id,
       k.run_id,
       CAST(t.task_index AS BIGINT) AS task_index,
       nullif(regexp_replace(t.task->>'task_key', '^\s+$', ''), '') AS task_key,
       TRY_CAST(t.task->>'attempt_number' AS BIGINT) AS attempt_number,
       TRY_CAST(t.task->>'start_time' AS BIGINT) AS start_time,
       TRY_CAST(t.task->>'end_time' AS BIGINT) AS end_time,
       TRY_CAST(t.task->>'setup_duration' AS BIGINT) AS setup_duration,
       TRY_CAST(t.task->>'execution_duration' AS BIGINT) AS execution_duration,
       TRY_CAST(t.task->>'cleanup_duration' AS BIGINT) AS cleanup_duration,
       nullif(regexp_replace(coalesce(t.task->'cluster_instance'->>'cluster_id', t.task->>'cluster_id'), '^\s+$', ''), '') AS cluster_id,
       nullif(regexp_replace(coalesce(t.task->'cluster_instance'->>'spark_context_id', t.task->>'spark_context_id'), '^\s+$', ''), '') AS spark_context_id,
       nullif(regexp_replace(coalesce(t.task->'state'->>'life_cycle_state', t.task->>'life_cycle_state'), '^\s+$', ''), '') AS life_cycle_state,
       nullif(regexp_replace(coalesce(t.task->'state'->>'result_state', t.task->>'result_state'), '^\s+$', ''), '') AS result_state,
       nullif(regexp_replace(coalesce(t.task->'state'->>'state_message', t.task->>'state_message'), '^\s+$', ''), '') AS state_message,
       nullif(regexp_replace(CASE WHEN json_type(t.task->'depends_on') = 'NULL' THEN NULL ELSE CAST(t.task->'depends_on' AS VARCHAR) END, '^\s+$', ''), '') AS depends_on,
       k.fetched_at AS snapshot_time
FROM kept_runs k,
     unnest(CASE WHEN json_type(k.rec->'tasks') = 'ARRAY' THEN json_extract(k.rec, '$.tasks[*]') END)
       WITH ORDINALITY AS t(task, task_index)
