SELECT workspace_id, unnest(range(min(date_trunc('minute', start_time)) - INTERVAL 1 MINUTE,
                                  max(date_trunc('minute', start_time)) + INTERVAL 1 SECOND,
                                  INTERVAL 1 MINUTE)) AS time_metric_minute
FROM node_timeline GROUP BY workspace_id
