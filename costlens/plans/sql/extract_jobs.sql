SELECT TRY_CAST(rec->>'job_id' AS BIGINT) AS job_id,
       workspace_id,
       nullif(regexp_replace(rec->>'creator_user_name', '^\s+$', ''), '') AS creator_user_name,
       TRY_CAST(rec->>'created_time' AS BIGINT) AS created_time,
       nullif(regexp_replace(rec->>'run_as_user_name', '^\s+$', ''), '') AS run_as_user_name,
       nullif(regexp_replace(coalesce(rec->'settings'->>'name', rec->>'name'), '^\s+$', ''), '') AS name,
       TRY_CAST(coalesce(rec->'settings'->>'max_concurrent_runs', rec->>'max_concurrent_runs') AS BIGINT) AS max_concurrent_runs,
       TRY_CAST(coalesce(rec->'settings'->>'timeout_seconds', rec->>'timeout_seconds') AS BIGINT) AS timeout_seconds,
       nullif(regexp_replace(coalesce(rec->'settings'->>'format', rec->>'format'), '^\s+$', ''), '') AS format,
       nullif(regexp_replace(CASE WHEN json_type(rec->'settings'->'schedule') = 'NULL' THEN NULL ELSE CAST(rec->'settings'->'schedule' AS VARCHAR) END, '^\s+$', ''), '') AS schedule,
       nullif(regexp_replace(CASE WHEN json_type(rec->'settings'->'email_notifications') = 'NULL' THEN NULL ELSE CAST(rec->'settings'->'email_notifications' AS VARCHAR) END, '^\s+$', ''), '') AS email_notifications,
       nullif(regexp_replace(CASE WHEN json_type(rec->'settings'->'tags') = 'NULL' THEN NULL ELSE CAST(rec->'settings'->'tags' AS VARCHAR) END, '^\s+$', ''), '') AS tags,
       nullif(regexp_replace(coalesce(rec->'deployment'->>'kind', rec->>'kind'), '^\s+$', ''), '') AS kind,
       nullif(regexp_replace(coalesce(rec->'deployment'->>'metadata_file_path', rec->>'metadata_file_path'), '^\s+$', ''), '') AS metadata_file_path,
       fetched_at AS snapshot_time
FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, k ORDER BY fetched_at DESC, CAST(rec AS VARCHAR) DESC) AS rn
      FROM (SELECT p.workspace_id, p.fetched_at, r.rec, TRY_CAST(rec->>'job_id' AS BIGINT) AS k
            FROM pages_ok p, unnest(json_extract(p.body, '$.jobs[*]')) AS r(rec)
            WHERE p.path LIKE '%/jobs/list') WHERE k IS NOT NULL)
WHERE rn = 1
