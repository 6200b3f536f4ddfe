SELECT job_run_creator,
       sign(m2) * ((2 * abs(m2) + 100) // 200) / 1e2 AS "2024-02",
       sign(m3) * ((2 * abs(m3) + 100) // 200) / 1e2 AS "2024-03",
       sign(m4) * ((2 * abs(m4) + 100) // 200) / 1e2 AS "2024-04"
FROM (SELECT job_run_creator,
             sum(weighted_u4) FILTER (WHERE strftime(usage_date, '%Y-%m') = '2024-02') AS m2,
             sum(weighted_u4) FILTER (WHERE strftime(usage_date, '%Y-%m') = '2024-03') AS m3,
             sum(weighted_u4) FILTER (WHERE strftime(usage_date, '%Y-%m') = '2024-04') AS m4
      FROM creator_weighted_x
      WHERE usage_date BETWEEN DATE '2024-02-01' AND DATE '2024-04-30'
      GROUP BY job_run_creator)
