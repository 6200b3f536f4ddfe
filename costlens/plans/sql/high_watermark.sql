SELECT workspace_id, max(usage_start_time) AS watermark FROM billing_usage GROUP BY 1
