WITH l AS (
  SELECT * FROM etl_task_metrics
  QUALIFY row_number() OVER (PARTITION BY dag_run_id, COALESCE(task_id, '')
    ORDER BY COALESCE(metric_id, 0) DESC, source_file DESC NULLS LAST, line_no DESC NULLS LAST) = 1),
m AS (
  SELECT dag_run_id, COALESCE(task_id, '') AS task_id,
    COALESCE(extract_time_sec, 0) AS e, COALESCE(transform_time_sec, 0) AS t, COALESCE(load_time_sec, 0) AS lo,
    COALESCE(total_execution_time_sec, 0) AS tt,
    CASE WHEN COALESCE(parallel_tasks_count, 0) = 0 THEN 1 ELSE parallel_tasks_count END AS p,
    COALESCE(speedup, 0) AS s, COALESCE(efficiency, 0) AS ef, COALESCE(amdahl_speedup, 0) AS am,
    COALESCE(critical_path_time_sec, 0) AS cp, COALESCE(etl_time_sec, 0) AS etl, COALESCE(predicted_time_old_sec, 0) AS old,
    COALESCE(measured_cpu_utilization, COALESCE(cpu_utilization, 0)) AS cpu,
    COALESCE(measured_ram_utilization, COALESCE(ram_utilization, 0)) AS ram
  FROM l),
s AS (SELECT *, CASE WHEN s <> 0 THEN s WHEN old > 0 AND tt > 0 THEN old / tt ELSE 1.0 END AS s2 FROM m)
SELECT dag_run_id, task_id,
  CASE WHEN e = 0 AND t = 0 AND lo = 0 THEN 0.2 * tt ELSE e END AS extract_time_sec,
  CASE WHEN e = 0 AND t = 0 AND lo = 0 THEN 0.6 * tt ELSE t END AS transform_time_sec,
  CASE WHEN e = 0 AND t = 0 AND lo = 0 THEN 0.2 * tt ELSE lo END AS load_time_sec,
  s2 AS speedup,
  CASE WHEN ef <> 0 THEN ef ELSE s2 / p END AS efficiency,
  CASE WHEN am <> 0 THEN am ELSE 1.0 / (0.15 + 0.85 / p) END AS amdahl_speedup,
  CASE WHEN cp <> 0 THEN cp ELSE tt END AS critical_path_time_sec,
  CASE WHEN etl <> 0 THEN etl ELSE tt END AS etl_time_sec,
  cpu AS cpu_utilization, ram AS ram_utilization
FROM s
