SELECT p.source_url, p.fetched_at, p.workspace_id, p.endpoint, p.record_field,
       CAST(r.i - 1 AS INTEGER) AS record_index, CAST(r.rec AS VARCHAR) AS record
FROM (SELECT source_url, fetched_at, body,
             nullif(regexp_extract(source_url, '^https://ws-([0-9]+)', 1), '') AS workspace_id,
             regexp_extract(source_url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS endpoint,
             CASE WHEN ends_with(regexp_extract(source_url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), '/jobs/runs/list') THEN 'runs'
                  WHEN ends_with(regexp_extract(source_url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), '/jobs/list') THEN 'jobs'
                  WHEN ends_with(regexp_extract(source_url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), '/clusters/list') THEN 'clusters'
                  WHEN ends_with(regexp_extract(source_url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), '/pipelines') THEN 'statuses'
                  WHEN ends_with(regexp_extract(source_url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), '/instance-pools/list') THEN 'instance_pools'
                  WHEN ends_with(regexp_extract(source_url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), '/sql/dashboards') THEN 'results'
                  WHEN ends_with(regexp_extract(source_url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), '/sql/warehouses') THEN 'warehouses'
                  WHEN ends_with(regexp_extract(source_url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), '/workspace/list') THEN 'objects'
             END AS record_field
      FROM api_pages WHERE json_valid(body)) p,
     unnest(CASE WHEN json_type(p.body->p.record_field) = 'ARRAY'
                 THEN CAST(p.body->p.record_field AS JSON[]) END) WITH ORDINALITY AS r(rec, i)
WHERE p.record_field IS NOT NULL
