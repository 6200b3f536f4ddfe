SELECT record_id, workspace_id, cloud, sku_name, usage_start_time, usage_end_time, usage_date,
       usage_quantity, record_type, usage_metadata.cluster_id AS cluster_id, price_start_time,
       est_dbu_price, list_u8 / 1e8 AS list_dbu_cost
FROM priced_x
