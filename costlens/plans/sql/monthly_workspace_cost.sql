SELECT w.workspace_name, strftime(c.usage_date, '%b %Y') AS usage_month,
       sum(c.dbu_u12) / 1e12 AS est_dbu_cost, sum(c.total_u16) / 1e16 AS est_total_cost
FROM cost_x c JOIN workspaces w ON w.workspace_id = c.workspace_id
WHERE lower(w.workspace_name) IN ('finance-prod', 'finance-dev', 'qa-shared')
GROUP BY ALL
