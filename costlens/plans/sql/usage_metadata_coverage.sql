SELECT count(DISTINCT usage_metadata.job_run_id) AS job_runs,
       count(DISTINCT usage_metadata.cluster_id) AS clusters,
       count(DISTINCT usage_metadata.warehouse_id) AS warehouses,
       count(DISTINCT usage_metadata.instance_pool_id) AS instance_pools,
       count(DISTINCT usage_metadata.notebook_id) AS notebooks,
       count(DISTINCT usage_metadata.dlt_pipeline_id) AS dlt_pipelines
FROM cost_x
