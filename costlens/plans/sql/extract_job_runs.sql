SELECT concat_ws('_', workspace_id, CAST(run_id AS VARCHAR)) AS id,
       workspace_id,
       run_id,
       TRY_CAST(rec->>'job_id' AS BIGINT) AS job_id,
       nullif(regexp_replace(rec->>'creator_user_name', '^\s+$', ''), '') AS creator_user_name,
       TRY_CAST(rec->>'number_in_job' AS BIGINT) AS number_in_job,
       TRY_CAST(rec->>'original_attempt_run_id' AS BIGINT) AS original_attempt_run_id,
       nullif(regexp_replace(rec->>'run_name', '^\s+$', ''), '') AS run_name,
       nullif(regexp_replace(rec->>'run_type', '^\s+$', ''), '') AS run_type,
       nullif(regexp_replace(rec->>'format', '^\s+$', ''), '') AS format,
       nullif(regexp_replace(rec->>'trigger', '^\s+$', ''), '') AS trigger,
       TRY_CAST(rec->>'start_time' AS BIGINT) AS start_time,
       TRY_CAST(rec->>'end_time' AS BIGINT) AS end_time,
       TRY_CAST(rec->>'setup_duration' AS BIGINT) AS setup_duration,
       TRY_CAST(rec->>'execution_duration' AS BIGINT) AS execution_duration,
       TRY_CAST(rec->>'cleanup_duration' AS BIGINT) AS cleanup_duration,
       TRY_CAST(rec->>'run_duration' AS BIGINT) AS run_duration,
       nullif(regexp_replace(coalesce(rec->'state'->>'life_cycle_state', rec->>'life_cycle_state'), '^\s+$', ''), '') AS life_cycle_state,
       nullif(regexp_replace(coalesce(rec->'state'->>'result_state', rec->>'result_state'), '^\s+$', ''), '') AS result_state,
       nullif(regexp_replace(coalesce(rec->'state'->>'state_message', rec->>'state_message'), '^\s+$', ''), '') AS state_message,
       nullif(regexp_replace(coalesce(rec->'state'->>'user_cancelled_or_timedout', rec->>'user_cancelled_or_timedout'), '^\s+$', ''), '') AS user_cancelled_or_timedout,
       nullif(regexp_replace(coalesce(rec->'schedule'->>'quartz_cron_expression', rec->>'quartz_cron_expression'), '^\s+$', ''), '') AS quartz_cron_expression,
       nullif(regexp_replace(coalesce(rec->'schedule'->>'timezone_id', rec->>'timezone_id'), '^\s+$', ''), '') AS timezone_id,
       nullif(regexp_replace(coalesce(rec->'schedule'->>'pause_status', rec->>'pause_status'), '^\s+$', ''), '') AS pause_status,
       fetched_at AS snapshot_time
FROM kept_runs
