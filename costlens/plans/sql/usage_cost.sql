SELECT c.record_id, c.workspace_id, c.cloud, c.sku_name, c.usage_start_time, c.usage_date,
       c.month_date, c.usage_quantity, c.cluster_id, c.custom_tags, c.usage_metadata,
       c.est_dbu_price, c.list_u8 / 1e8 AS list_dbu_cost, r.discount_u4 / 1e4 AS discount,
       r.markup_u4 / 1e4 AS markup, c.dbu_u12 / 1e12 AS est_dbu_cost,
       c.infra_u16 / 1e16 AS est_infra_cost, c.total_u16 / 1e16 AS est_total_cost
FROM cost_x c JOIN rates_x r USING (month_date)
