WITH agg AS (
WITH l AS (
  SELECT * FROM etl_task_metrics
  QUALIFY row_number() OVER (PARTITION BY dag_run_id, COALESCE(task_id, '')
    ORDER BY COALESCE(metric_id, 0) DESC, source_file DESC NULLS LAST, line_no DESC NULLS LAST) = 1),
m AS (
  SELECT COALESCE(dataset_size, '') AS dataset_size,
    COALESCE(extract_time_sec, 0) AS e, COALESCE(transform_time_sec, 0) AS t, COALESCE(load_time_sec, 0) AS lo,
    COALESCE(total_execution_time_sec, 0) AS tot,
    CASE WHEN COALESCE(parallel_tasks_count, 0) = 0 THEN 1 ELSE parallel_tasks_count END AS p,
    COALESCE(measured_cpu_utilization, COALESCE(cpu_utilization, 0)) AS cpu,
    COALESCE(measured_ram_utilization, COALESCE(ram_utilization, 0)) AS ram,
    COALESCE(speedup, 0) AS speedup, COALESCE(efficiency, 0) AS efficiency, COALESCE(amdahl_speedup, 0) AS amdahl,
    COALESCE(load_balance_coeff, 0) AS lb, COALESCE(task_load, 0) AS tl, COALESCE(critical_path_time_sec, 0) AS cp,
    COALESCE(etl_time_sec, 0) AS etl, COALESCE(predicted_time_new_sec, 0) AS pn
  FROM l WHERE COALESCE(status, 'success') = 'success')
SELECT dataset_size,
  AVG(e) AS avg_extract_time_sec, MIN(e) AS min_extract_time_sec, MAX(e) AS max_extract_time_sec,
  AVG(t) AS avg_transform_time_sec, MIN(t) AS min_transform_time_sec, MAX(t) AS max_transform_time_sec,
  AVG(lo) AS avg_load_time_sec, MIN(lo) AS min_load_time_sec, MAX(lo) AS max_load_time_sec,
  AVG(tot) AS avg_total_time_sec, MIN(tot) AS min_total_time_sec, MAX(tot) AS max_total_time_sec,
  AVG(p) AS avg_parallel_tasks, AVG(cpu) AS avg_cpu_utilization, AVG(ram) AS avg_ram_utilization,
  AVG(speedup) AS avg_speedup, AVG(efficiency) AS avg_efficiency, AVG(amdahl) AS avg_amdahl_speedup,
  AVG(lb) AS avg_load_balance_coeff, AVG(tl) AS avg_task_load, AVG(cp) AS avg_critical_path_time_sec,
  AVG(etl) AS avg_etl_time_sec, AVG(pn) AS avg_predicted_time_new_sec
FROM m GROUP BY dataset_size
), d AS (SELECT AVG(avg_task_load) AS dag_avg FROM agg),
r AS (
  SELECT agg.*, d.dag_avg,
    CAST(CEIL(agg.avg_task_load / NULLIF(d.dag_avg, 0)) AS INTEGER) AS r
  FROM agg, d)
SELECT dataset_size, avg_task_load AS task_integral_load, dag_avg AS dag_avg_load, avg_total_time_sec, avg_parallel_tasks,
  avg_cpu_utilization, avg_ram_utilization, avg_load_balance_coeff AS load_balance_coeff,
  CAST(CASE
    WHEN avg_cpu_utilization > 0.8 OR avg_ram_utilization > 0.8 THEN GREATEST(1, LEAST(8, r) - 1)
    WHEN avg_cpu_utilization < 0.5 AND avg_ram_utilization < 0.5 THEN LEAST(8, GREATEST(1, r) + 1)
    ELSE LEAST(8, GREATEST(1, r)) END AS INTEGER) AS recommended_parallel_tasks
FROM r
