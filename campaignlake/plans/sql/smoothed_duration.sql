WITH l AS (
  SELECT * FROM etl_task_metrics
  QUALIFY row_number() OVER (PARTITION BY dag_run_id, COALESCE(task_id, '')
    ORDER BY COALESCE(metric_id, 0) DESC, source_file DESC NULLS LAST, line_no DESC NULLS LAST) = 1)
SELECT dag_run_id, COALESCE(task_id, '') AS task_id,
  0.3 * GREATEST(COALESCE(total_execution_time_sec, 0), 0) + 0.7 * GREATEST(COALESCE(predicted_time_old_sec, 0), 0) AS smoothed_sec
FROM l
