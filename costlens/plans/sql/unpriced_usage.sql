SELECT u.record_id, u.workspace_id, u.cloud, u.sku_name, u.usage_start_time, u.usage_end_time,
       u.usage_quantity,
       CASE WHEN NOT EXISTS (SELECT 1 FROM list_prices p WHERE p.cloud = u.cloud AND p.sku_name = u.sku_name)
              THEN 'NO_SKU_PRICE'
            WHEN NOT EXISTS (SELECT 1 FROM list_prices p WHERE p.cloud = u.cloud AND p.sku_name = u.sku_name
                             AND p.price_start_time <= u.usage_start_time)
              THEN 'NOT_STARTED'
            ELSE 'STRADDLES_CHANGE' END AS reason
FROM billing_usage u
WHERE NOT EXISTS (SELECT 1 FROM list_prices p WHERE p.cloud = u.cloud AND p.sku_name = u.sku_name
                  AND p.price_start_time <= u.usage_start_time
                  AND (p.price_end_time IS NULL OR u.usage_end_time <= p.price_end_time))
