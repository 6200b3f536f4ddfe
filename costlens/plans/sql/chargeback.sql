SELECT job_run_creator, total_u4_r / 1e2 AS total_cluster_cost, c_u2 / 1e2 AS creator_cost,
       CASE WHEN t_u4 IS NULL OR t_u4 = 0 OR c_u2 IS NULL THEN NULL ELSE
         sign(c_u2) * sign(t_u4) * ((2 * abs(c_u2) * 10000 + abs(t_u4)) // (2 * abs(t_u4))) / 1e2
       END AS pct_attribution
FROM (SELECT job_run_creator, t_u4,
             sign(s_u4) * ((2 * abs(s_u4) + 100) // 200) AS c_u2,
             sign(t_u4) * ((2 * abs(t_u4) + 100) // 200) AS total_u4_r
      FROM (SELECT job_run_creator, sum(weighted_u4) AS s_u4 FROM creator_weighted_x
            WHERE usage_date BETWEEN DATE '2024-02-01' AND DATE '2024-04-30' GROUP BY ALL),
           (SELECT sum(weighted_u4) AS t_u4 FROM creator_weighted_x
            WHERE usage_date BETWEEN DATE '2024-02-01' AND DATE '2024-04-30'))
