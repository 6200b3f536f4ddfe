SELECT job_run_creator, usage_date, s_u4 / 1e4 AS creator_exec_duration_weighted_cluster_cost,
       CASE WHEN day_u4 IS NULL OR day_u4 = 0 OR s_u4 IS NULL THEN NULL ELSE
         sign(s_u4) * sign(day_u4) * ((2 * abs(s_u4) * 10000 + abs(day_u4)) // (2 * abs(day_u4))) / 1e4
       END AS daily_pct_cost
FROM (SELECT job_run_creator, usage_date, s_u4, sum(s_u4) OVER (PARTITION BY usage_date) AS day_u4
      FROM (SELECT job_run_creator, usage_date, sum(weighted_u4) AS s_u4
            FROM creator_weighted_x GROUP BY ALL))
