WITH warehouse_x AS (
  SELECT usage_date, usage_metadata.warehouse_id AS warehouse_id, sum(total_u16) AS cost
  FROM cost_x WHERE usage_metadata.warehouse_id IS NOT NULL GROUP BY ALL
),
user_x AS (
  SELECT CAST(start_time AS DATE) AS usage_date, compute.warehouse_id AS warehouse_id, executed_by,
         CAST(sum(coalesce(total_duration_ms, 0)) AS HUGEINT) AS duration
  FROM (SELECT DISTINCT * FROM query_history) GROUP BY ALL
),
day_x AS (
  SELECT usage_date, warehouse_id, sum(duration) AS day_duration FROM user_x GROUP BY ALL HAVING sum(duration) <> 0
),
share_x AS (
  SELECT w.*, u.executed_by, coalesce(u.duration, 0) AS duration,
         w.cost * coalesce(u.duration, 1) AS part, coalesce(d.day_duration, 1) * CAST(1000000000000 AS HUGEINT) AS whole
  FROM warehouse_x w LEFT JOIN day_x d ON d.usage_date = w.usage_date AND d.warehouse_id = w.warehouse_id
  LEFT JOIN user_x u ON u.usage_date = d.usage_date AND u.warehouse_id = d.warehouse_id
)
SELECT usage_date, warehouse_id, executed_by, duration AS statement_duration, cost / 1e16 AS warehouse_cost,
       sign(part) * ((2 * abs(part) + whole) // (2 * whole)) / 1e4 AS user_cost
FROM share_x
