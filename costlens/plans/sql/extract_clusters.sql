SELECT nullif(regexp_replace(rec->>'cluster_id', '^\s+$', ''), '') AS cluster_id,
       workspace_id,
       nullif(regexp_replace(rec->>'cluster_name', '^\s+$', ''), '') AS cluster_name,
       nullif(regexp_replace(rec->>'spark_version', '^\s+$', ''), '') AS spark_version,
       nullif(regexp_replace(rec->>'node_type_id', '^\s+$', ''), '') AS node_type_id,
       nullif(regexp_replace(rec->>'driver_node_type_id', '^\s+$', ''), '') AS driver_node_type_id,
       nullif(regexp_replace(rec->>'cluster_source', '^\s+$', ''), '') AS cluster_source,
       nullif(regexp_replace(rec->>'state', '^\s+$', ''), '') AS state,
       nullif(regexp_replace(rec->>'state_message', '^\s+$', ''), '') AS state_message,
       TRY_CAST(rec->>'start_time' AS BIGINT) AS start_time,
       TRY_CAST(rec->>'last_activity_time' AS BIGINT) AS last_activity_time,
       nullif(regexp_replace(rec->>'creator_user_name', '^\s+$', ''), '') AS creator_user_name,
       TRY_CAST(rec->>'num_workers' AS BIGINT) AS num_workers,
       nullif(regexp_replace(CASE WHEN json_type(rec->'autoscale') = 'NULL' THEN NULL ELSE CAST(rec->'autoscale' AS VARCHAR) END, '^\s+$', ''), '') AS autoscale,
       nullif(regexp_replace(rec->>'data_security_mode', '^\s+$', ''), '') AS data_security_mode,
       nullif(regexp_replace(CASE WHEN json_type(rec->'init_scripts') = 'NULL' THEN NULL ELSE CAST(rec->'init_scripts' AS VARCHAR) END, '^\s+$', ''), '') AS init_scripts,
       nullif(regexp_replace(rec->>'kind', '^\s+$', ''), '') AS kind,
       nullif(regexp_replace(coalesce(rec->'cloud_attributes'->>'availability', rec->>'availability'), '^\s+$', ''), '') AS availability,
       TRY_CAST(coalesce(rec->'cloud_attributes'->>'first_on_demand', rec->>'first_on_demand') AS BIGINT) AS first_on_demand,
       TRY_CAST(coalesce(rec->'cloud_attributes'->>'spot_bid_max_price', rec->>'spot_bid_max_price') AS DOUBLE) AS spot_bid_max_price,
       fetched_at AS snapshot_time
FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, k ORDER BY fetched_at DESC, CAST(rec AS VARCHAR) DESC) AS rn
      FROM (SELECT p.workspace_id, p.fetched_at, r.rec, rec->>'cluster_id' AS k
            FROM pages_ok p, unnest(json_extract(p.body, '$.clusters[*]')) AS r(rec)
            WHERE p.path LIKE '%/clusters/list') WHERE k IS NOT NULL)
WHERE rn = 1
