WITH rows AS (
  SELECT task_id, COALESCE(measured_cpu_utilization, cpu_utilization) AS cpu, COALESCE(measured_ram_utilization, ram_utilization) AS ram,
    COALESCE(planned_cpu_utilization, cpu_utilization, 0) AS pcpu, COALESCE(planned_ram_utilization, ram_utilization, 0) AS pram,
    CASE WHEN regexp_matches(trim(execution_date), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}')
       THEN TRY_CAST(replace(trim(execution_date), 'T', ' ') AS TIMESTAMPTZ) END AS ts, metric_id, source_file, line_no
  FROM etl_task_metrics WHERE task_id IS NOT NULL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY task_id
    ORDER BY ts DESC NULLS LAST, COALESCE(metric_id, 0) DESC, source_file DESC NULLS LAST, line_no DESC NULLS LAST) AS INTEGER) AS rank
  FROM rows WHERE cpu IS NOT NULL AND ram IS NOT NULL)
SELECT task_id, rank, cpu AS cpu_utilization, ram AS ram_utilization, pcpu AS planned_cpu_utilization, pram AS planned_ram_utilization
FROM ranked WHERE rank <= 20
