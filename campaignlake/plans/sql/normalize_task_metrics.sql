WITH l AS (
  SELECT * FROM etl_task_metrics
  QUALIFY row_number() OVER (PARTITION BY dag_run_id, COALESCE(task_id, '')
    ORDER BY COALESCE(metric_id, 0) DESC, source_file DESC NULLS LAST, line_no DESC NULLS LAST) = 1)
SELECT COALESCE(metric_id, 0) AS metric_id, COALESCE(task_id, '') AS task_id, dag_run_id,
  CASE WHEN regexp_matches(trim(execution_date), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}')
       THEN CAST(TRY_CAST(replace(trim(execution_date), 'T', ' ') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS execution_date,
  COALESCE(dataset_size, '') AS dataset_size,
  COALESCE(rows_clients, 0) AS rows_clients, COALESCE(rows_transactions, 0) AS rows_transactions,
  COALESCE(rows_clickstream, 0) AS rows_clickstream, COALESCE(rows_offers, 0) AS rows_offers,
  COALESCE(rows_client_offers, 0) AS rows_client_offers,
  COALESCE(extract_time_sec, 0) AS extract_time_sec, COALESCE(transform_time_sec, 0) AS transform_time_sec,
  COALESCE(load_time_sec, 0) AS load_time_sec, COALESCE(total_execution_time_sec, 0) AS total_execution_time_sec,
  CAST(CASE WHEN COALESCE(parallel_tasks_count, 0) = 0 THEN 1 ELSE parallel_tasks_count END AS INTEGER) AS parallel_tasks_count,
  COALESCE(task_load, 0) AS task_load, COALESCE(avg_task_load, 0) AS avg_task_load,
  COALESCE(cpu_utilization, 0) AS cpu_utilization, COALESCE(ram_utilization, 0) AS ram_utilization,
  COALESCE(planned_cpu_utilization, 0) AS planned_cpu_utilization, COALESCE(planned_ram_utilization, 0) AS planned_ram_utilization,
  measured_cpu_utilization, measured_ram_utilization,
  COALESCE(resource_signal_source, '') AS resource_signal_source,
  COALESCE(speedup, 0) AS speedup, COALESCE(efficiency, 0) AS efficiency, COALESCE(amdahl_speedup, 0) AS amdahl_speedup,
  COALESCE(critical_path_time_sec, 0) AS critical_path_time_sec, COALESCE(etl_time_sec, 0) AS etl_time_sec,
  COALESCE(load_balance_coeff, 0) AS load_balance_coeff, COALESCE(predicted_time_old_sec, 0) AS predicted_time_old_sec,
  COALESCE(predicted_time_new_sec, 0) AS predicted_time_new_sec, COALESCE(spark_app_name, '') AS spark_app_name,
  CAST(COALESCE(spark_shuffle_partitions, 0) AS INTEGER) AS spark_shuffle_partitions, COALESCE(status, 'success') AS status
FROM l
