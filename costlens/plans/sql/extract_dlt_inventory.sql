SELECT nullif(regexp_replace(rec->>'pipeline_id', '^\s+$', ''), '') AS pipeline_id,
       workspace_id,
       nullif(regexp_replace(rec->>'name', '^\s+$', ''), '') AS name,
       nullif(regexp_replace(rec->>'state', '^\s+$', ''), '') AS state,
       nullif(regexp_replace(rec->>'creator_user_name', '^\s+$', ''), '') AS creator_user_name,
       nullif(regexp_replace(CASE WHEN json_type(rec->'latest_updates') = 'NULL' THEN NULL ELSE CAST(rec->'latest_updates' AS VARCHAR) END, '^\s+$', ''), '') AS latest_updates,
       fetched_at AS snapshot_time
FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, k ORDER BY fetched_at DESC, CAST(rec AS VARCHAR) DESC) AS rn
      FROM (SELECT p.workspace_id, p.fetched_at, r.rec, rec->>'pipeline_id' AS k
            FROM pages_ok p, unnest(json_extract(p.body, '$.statuses[*]')) AS r(rec)
            WHERE p.path LIKE '%/api/2.0/pipelines') WHERE k IS NOT NULL)
WHERE rn = 1
