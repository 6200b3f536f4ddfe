SELECT nullif(regexp_replace(rec->>'instance_pool_id', '^\s+$', ''), '') AS instance_pool_id,
       workspace_id,
       nullif(regexp_replace(rec->>'instance_pool_name', '^\s+$', ''), '') AS instance_pool_name,
       nullif(regexp_replace(rec->>'node_type_id', '^\s+$', ''), '') AS node_type_id,
       TRY_CAST(rec->>'min_idle_instances' AS BIGINT) AS min_idle_instances,
       TRY_CAST(rec->>'idle_instance_autotermination_minutes' AS BIGINT) AS idle_instance_autotermination_minutes,
       nullif(regexp_replace(CASE WHEN json_type(rec->'stats') = 'NULL' THEN NULL ELSE CAST(rec->'stats' AS VARCHAR) END, '^\s+$', ''), '') AS stats,
       fetched_at AS snapshot_time
FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, k ORDER BY fetched_at DESC, CAST(rec AS VARCHAR) DESC) AS rn
      FROM (SELECT p.workspace_id, p.fetched_at, r.rec, rec->>'instance_pool_id' AS k
            FROM pages_ok p, unnest(json_extract(p.body, '$.instance_pools[*]')) AS r(rec)
            WHERE p.path LIKE '%/instance-pools/list') WHERE k IS NOT NULL)
WHERE rn = 1
