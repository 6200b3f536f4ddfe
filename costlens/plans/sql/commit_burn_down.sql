SELECT usage_month, list_u8 / 1e8 AS list_dbu_cost,
       sum(list_u8) OVER (ORDER BY usage_month) / 1e8 AS list_dbu_cost_running_total,
       dbu_u12 / 1e12 AS est_dbu_cost,
       sum(dbu_u12) OVER (ORDER BY usage_month) / 1e12 AS est_dbu_cost_running_total
FROM (SELECT CAST(date_trunc('month', usage_date) AS DATE) AS usage_month, sum(list_u8) AS list_u8,
             sum(dbu_u12) AS dbu_u12
      FROM cost_x WHERE workspace_id IN (SELECT workspace_id FROM workspaces)
        AND usage_date BETWEEN DATE '2024-02-01' AND DATE '2024-04-30'
      GROUP BY 1)
