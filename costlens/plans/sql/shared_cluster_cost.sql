SELECT cluster_name, CAST(date_trunc('month', usage_date) AS DATE) AS usage_month,
       cluster_data_security_mode, sum(weighted_u4) / 1e4 AS est_tot_cost
FROM job_weighted_x WHERE usage_date >= DATE '2024-03-01' AND usage_date < DATE '2024-04-01'
GROUP BY ALL
