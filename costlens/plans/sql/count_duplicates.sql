SELECT 'billing_usage' AS table_name, 'record_id' AS key_columns,
       count(*) - count(DISTINCT {'k': record_id}) AS surplus_rows FROM billing_usage
UNION ALL
SELECT 'cluster_history', 'cluster_id,change_time', count(*) - count(DISTINCT {'a': cluster_id, 'b': change_time})
FROM cluster_history
UNION ALL
SELECT 'node_timeline', 'instance_id,start_time', count(*) - count(DISTINCT {'a': instance_id, 'b': start_time})
FROM node_timeline
UNION ALL
SELECT 'query_history', 'statement_id', count(*) - count(DISTINCT {'k': statement_id}) FROM query_history
