SELECT tag_value, usage_date, bu_u12 / 1e12 AS bu_cost, total_u12 / 1e12 AS total_cost,
       CASE WHEN total_u12 = 0 THEN NULL ELSE
         sign(bu_u12) * sign(total_u12) * ((2 * abs(bu_u12) * 10000 + abs(total_u12)) // (2 * abs(total_u12))) / 1e4
       END AS period_pct_cost
FROM (SELECT tag_value, usage_date, bu_u12, sum(bu_u12) OVER (PARTITION BY usage_date) AS total_u12
      FROM (SELECT custom_tags['x_Owner'] AS tag_value, usage_date, sum(dbu_u12) AS bu_u12
            FROM cost_x GROUP BY ALL))
