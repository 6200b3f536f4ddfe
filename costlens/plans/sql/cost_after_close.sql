WITH arrived_x AS (
  SELECT CAST(date_trunc('month', usage_date) AS DATE) AS usage_month,
         CAST(date_trunc('month', ingestion_date) AS DATE) AS ingestion_month,
         sum(total_u16) AS arrived, coalesce(sum(total_u16) FILTER (WHERE record_type <> 'ORIGINAL'), 0) AS corrected
  FROM cost_x GROUP BY ALL
)
SELECT a.usage_month, a.ingestion_month, a.arrived / 1e16 AS arrived_cost, a.corrected / 1e16 AS correction_cost,
       (SELECT sum(b.arrived) FROM arrived_x b
        WHERE b.usage_month = a.usage_month AND b.ingestion_month <= a.ingestion_month) / 1e16 AS known_cost
FROM arrived_x a
