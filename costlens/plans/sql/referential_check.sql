SELECT 'usage_to_prices' AS check_name,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM list_prices p WHERE p.cloud = u.cloud AND p.sku_name = u.sku_name
          AND p.price_start_time <= u.usage_start_time AND (p.price_end_time IS NULL OR u.usage_end_time <= p.price_end_time))) AS matched,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM list_prices p WHERE p.cloud = u.cloud AND p.sku_name = u.sku_name
          AND p.price_start_time <= u.usage_start_time AND (p.price_end_time IS NULL OR u.usage_end_time <= p.price_end_time))) AS unmatched
FROM billing_usage u
UNION ALL
SELECT 'runs_to_jobs', count(*) FILTER (WHERE j.job_id IS NOT NULL), count(*) FILTER (WHERE j.job_id IS NULL)
FROM runs_x r LEFT JOIN jobs_x j ON j.workspace_id = r.workspace_id AND j.job_id = r.job_id
UNION ALL
SELECT 'runs_to_tasks', count(*) FILTER (WHERE EXISTS (SELECT 1 FROM tasks_x t WHERE t.workspace_id = r.workspace_id AND t.run_id = r.run_id)),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM tasks_x t WHERE t.workspace_id = r.workspace_id AND t.run_id = r.run_id))
FROM runs_x r
UNION ALL
SELECT 'tasks_to_runs', count(*) FILTER (WHERE EXISTS (SELECT 1 FROM runs_x r WHERE t.workspace_id = r.workspace_id AND t.run_id = r.run_id)),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM runs_x r WHERE t.workspace_id = r.workspace_id AND t.run_id = r.run_id))
FROM tasks_x t
UNION ALL
SELECT 'tasks_to_clusters', count(*) FILTER (WHERE EXISTS (SELECT 1 FROM clusters_latest_x c WHERE c.cluster_id = t.cluster_id)),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM clusters_latest_x c WHERE c.cluster_id = t.cluster_id))
FROM tasks_x t WHERE t.cluster_id IS NOT NULL
