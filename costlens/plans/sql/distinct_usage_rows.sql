SELECT DISTINCT * FROM billing_usage
