SELECT nullif(regexp_replace(rec->>'id', '^\s+$', ''), '') AS id,
       workspace_id,
       nullif(regexp_replace(rec->>'name', '^\s+$', ''), '') AS name,
       nullif(regexp_replace(rec->>'cluster_size', '^\s+$', ''), '') AS cluster_size,
       TRY_CAST(rec->>'min_num_clusters' AS BIGINT) AS min_num_clusters,
       TRY_CAST(rec->>'max_num_clusters' AS BIGINT) AS max_num_clusters,
       TRY_CAST(rec->>'auto_stop_mins' AS BIGINT) AS auto_stop_mins,
       nullif(regexp_replace(rec->>'enable_serverless_compute', '^\s+$', ''), '') AS enable_serverless_compute,
       nullif(regexp_replace(rec->>'state', '^\s+$', ''), '') AS state,
       fetched_at AS snapshot_time
FROM (SELECT *, row_number() OVER (PARTITION BY workspace_id, k ORDER BY fetched_at DESC, CAST(rec AS VARCHAR) DESC) AS rn
      FROM (SELECT p.workspace_id, p.fetched_at, r.rec, rec->>'id' AS k
            FROM pages_ok p, unnest(json_extract(p.body, '$.warehouses[*]')) AS r(rec)
            WHERE p.path LIKE '%/sql/warehouses') WHERE k IS NOT NULL)
WHERE rn = 1
