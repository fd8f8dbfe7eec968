WITH rows AS (
  SELECT *, CASE WHEN regexp_matches(trim(execution_date), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}')
       THEN TRY_CAST(replace(trim(execution_date), 'T', ' ') AS TIMESTAMPTZ) END AS ts
  FROM etl_task_metrics WHERE task_id IS NOT NULL AND total_execution_time_sec IS NOT NULL),
recent AS (
  SELECT * FROM rows
  QUALIFY row_number() OVER (PARTITION BY task_id
    ORDER BY ts DESC NULLS LAST, COALESCE(metric_id, 0) DESC, source_file DESC NULLS LAST, line_no DESC NULLS LAST) <= 20),
per AS (
  SELECT task_id, COUNT(*) FILTER (WHERE total_execution_time_sec >= 0) AS n,
    AVG(total_execution_time_sec) FILTER (WHERE total_execution_time_sec >= 0) AS mean_sec
  FROM recent GROUP BY task_id),
tasks AS (SELECT DISTINCT task_id FROM etl_task_metrics WHERE task_id IS NOT NULL),
fallback(p, sec) AS (VALUES ('q01', 120.0), ('q02', 110.0), ('q03', 100.0), ('q04', 90.0), ('q05', 80.0),
  ('q06', 150.0), ('q07', 100.0), ('q08', 130.0), ('q09', 80.0), ('q10', 60.0), ('q11', 70.0), ('q12', 120.0),
  ('q13', 130.0), ('q14', 40.0), ('q15', 30.0), ('q16', 160.0), ('q17', 50.0), ('q18', 40.0), ('q19', 30.0), ('q20', 110.0))
SELECT t.task_id, CAST(COALESCE(per.n, 0) AS BIGINT) AS history_count,
  CAST(CASE WHEN COALESCE(per.n, 0) > 0 AND COALESCE(per.mean_sec, 0) <> 0 THEN per.mean_sec ELSE COALESCE(f.sec, 0) END AS DOUBLE) AS forecast_sec
FROM tasks t LEFT JOIN per ON t.task_id = per.task_id LEFT JOIN fallback f ON substr(t.task_id, 1, 3) = f.p
