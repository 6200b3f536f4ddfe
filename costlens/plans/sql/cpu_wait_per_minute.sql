SELECT CAST(time_metric_minute AS DATE) AS metric_date, CAST(hour(time_metric_minute) AS INTEGER) AS metric_hour,
       CAST(minute(time_metric_minute) AS INTEGER) AS metric_minute, avg(cpu_wait_percent) AS cpu_wait_percent
FROM minute_matrix_x WHERE CAST(time_metric_minute AS DATE) = (SELECT d FROM busiest_day_x)
GROUP BY ALL
