SELECT l.cluster_name, CAST(date_trunc('month', c.usage_date) AS DATE) AS usage_month,
       sum(c.dbu_u12) / 1e12 AS est_dbu_cost, sum(c.total_u16) / 1e16 AS est_total_cost
FROM cost_x c JOIN workspaces w ON w.workspace_id = c.workspace_id
JOIN clusters_latest_x l ON l.cluster_id = c.cluster_id
WHERE starts_with(lower(l.cluster_name), 'shared')
GROUP BY ALL
