SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY record_id
                                   ORDER BY ingestion_date, usage_start_time, record_type) AS rn
      FROM billing_usage)
WHERE rn > 1
