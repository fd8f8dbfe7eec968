SELECT dag_run_id, COALESCE(task_id, '') AS task_id, metric_id, source_file, line_no, status
FROM etl_task_metrics
QUALIFY row_number() OVER (PARTITION BY dag_run_id, COALESCE(task_id, '')
  ORDER BY COALESCE(metric_id, 0) DESC, source_file DESC NULLS LAST, line_no DESC NULLS LAST) = 1
