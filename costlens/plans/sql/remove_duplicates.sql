SELECT * FROM billing_usage
WHERE record_id IS NULL
   OR record_id NOT IN (SELECT record_id FROM billing_usage WHERE record_id IS NOT NULL
                        GROUP BY record_id HAVING count(*) > 1)
