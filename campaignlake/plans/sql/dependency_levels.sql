WITH l AS (
  SELECT * FROM etl_task_metrics
  QUALIFY row_number() OVER (PARTITION BY dag_run_id, COALESCE(task_id, '')
    ORDER BY COALESCE(metric_id, 0) DESC, source_file DESC NULLS LAST, line_no DESC NULLS LAST) = 1),
lv(task, level) AS (VALUES ('q01',1),('q02',1),('q03',1),('q04',1),('q05',1),('q06',1),('q07',1),('q08',1),('q09',1),
  ('q10',1),('q11',1),('q12',1),('q13',1),('q14',1),('q15',1),('q16',2),('q17',3),('q20',3),('q18',4),('q19',5)),
r AS (
  SELECT l.dag_run_id, l.task_id, lv.level, COALESCE(l.task_load, 0) AS L, COALESCE(l.predicted_time_new_sec, 0) AS T
  FROM l JOIN lv ON substr(l.task_id, 1, 3) = lv.task),
s AS (
  SELECT *, AVG(L) OVER (PARTITION BY dag_run_id) AS mean_l, MAX(L) OVER (PARTITION BY dag_run_id) AS max_l,
    MAX(T) OVER (PARTITION BY dag_run_id) AS max_t FROM r),
c AS (
  SELECT *,
    (0.7 * CASE WHEN mean_l > 0 THEN L / mean_l ELSE 0 END + 0.3 * CASE WHEN max_t > 0 THEN T / max_t ELSE 0 END)
    * (1 + 0.25 * GREATEST(CASE WHEN mean_l > 0 THEN max_l / mean_l ELSE 0 END - 1, 0)) AS criticality
  FROM s)
SELECT dag_run_id, task_id, CAST(level AS INTEGER) AS level, CAST(criticality AS DOUBLE) AS criticality,
  CAST(row_number() OVER (PARTITION BY dag_run_id ORDER BY level, criticality DESC, task_id) AS INTEGER) AS rank
FROM c
