SELECT c.workspace_id, w.workspace_name, c.usage_date, c.sku_name, c.cluster_id, l.cluster_name,
       sum(c.dbu_u12) / 1e12 AS est_tot_dbu_cost, sum(c.infra_u16) / 1e16 AS est_tot_infra_cost,
       sum(c.total_u16) / 1e16 AS est_total_cost
FROM cost_x c JOIN workspaces w ON w.workspace_id = c.workspace_id
JOIN clusters_latest_x l ON l.cluster_id = c.cluster_id
GROUP BY ALL
