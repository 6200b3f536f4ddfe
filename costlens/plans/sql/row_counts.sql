SELECT 'billing_usage' AS table_name, (SELECT count(*) FROM billing_usage) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM billing_usage)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM billing_usage WHERE COLUMNS(*) IS NOT NULL)) AS distinct_rows_without_nulls
UNION ALL
SELECT 'cluster_history' AS table_name, (SELECT count(*) FROM cluster_history) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM cluster_history)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM cluster_history WHERE COLUMNS(*) IS NOT NULL)) AS distinct_rows_without_nulls
UNION ALL
SELECT 'node_timeline' AS table_name, (SELECT count(*) FROM node_timeline) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM node_timeline)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM node_timeline WHERE COLUMNS(*) IS NOT NULL)) AS distinct_rows_without_nulls
UNION ALL
SELECT 'query_history' AS table_name, (SELECT count(*) FROM query_history) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM query_history)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM query_history WHERE COLUMNS(*) IS NOT NULL)) AS distinct_rows_without_nulls
UNION ALL
SELECT 'api_pages' AS table_name, (SELECT count(*) FROM api_pages) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM api_pages)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM api_pages WHERE COLUMNS(*) IS NOT NULL)) AS distinct_rows_without_nulls
