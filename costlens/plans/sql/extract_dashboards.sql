SELECT nullif(regexp_replace(rec->>'id', '^\s+$', ''), '') AS id,
       workspace_id,
       nullif(regexp_replace(rec->>'name', '^\s+$', ''), '') AS name,
       nullif(regexp_replace(rec->>'slug', '^\s+$', ''), '') AS slug,
       TRY_CAST(rec->>'user_id' AS BIGINT) AS user_id,
       nullif(regexp_replace(coalesce(rec->'options'->>'folder_node_status', rec->>'folder_node_status'), '^\s+$', ''), '') AS folder_node_status,
       nullif(regexp_replace(coalesce(rec->'options'->>'run_as_role', rec->>'run_as_role'), '^\s+$', ''), '') AS run_as_role,
       nullif(regexp_replace(coalesce(rec->'options'->>'parent', rec->>'parent'), '^\s+$', ''), '') AS parent,
       nullif(regexp_replace(CASE WHEN json_type(rec->'tags') = 'NULL' THEN NULL ELSE CAST(rec->'tags' AS VARCHAR) END, '^\s+$', ''), '') AS tags,
       nullif(regexp_replace(rec->>'is_archived', '^\s+$', ''), '') AS is_archived,
       fetched_at AS snapshot_time
FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, k ORDER BY fetched_at DESC, CAST(rec AS VARCHAR) DESC) AS rn
      FROM (SELECT p.workspace_id, p.fetched_at, r.rec, rec->>'id' AS k
            FROM pages_ok p, unnest(json_extract(p.body, '$.results[*]')) AS r(rec)
            WHERE p.path LIKE '%/sql/dashboards') WHERE k IS NOT NULL)
WHERE rn = 1
