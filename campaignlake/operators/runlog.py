"""The daily batch's task-run log: choosing, typing and ordering records.

The raw log (``etl_task_metrics``) holds retries, re-logged lines and exact
repeats. One record per (run, task) is the attempt with the highest
``metric_id`` (null as 0), a tie going to the later logged line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignlake.functions import iso_timestamp
from campaignlake.operators.latest import best_per_key
from campaignlake.sources.schemas import RUN_METRICS_SCHEMA

TEXT_DEFAULTS = ("task_id", "dataset_size", "resource_signal_source", "spark_app_name")
KEEP_NULL = ("measured_cpu_utilization", "measured_ram_utilization")


def with_task_key(log: DataFrame) -> DataFrame:
    """``task_id`` with null read as the empty string."""
    return log.withColumn("task_id", F.coalesce(F.col("task_id"), F.lit("")))


def latest_order() -> tuple[Column, ...]:
    """Latest attempt first: highest metric id (null as 0), then the later logged line."""
    return (
        F.coalesce(F.col("metric_id"), F.lit(0)).desc(),
        F.col("source_file").desc_nulls_last(),
        F.col("line_no").desc_nulls_last(),
    )


def latest_records(log: DataFrame) -> DataFrame:
    """One raw record per (dag_run_id, task_id): highest metric id, then later line."""
    return best_per_key(with_task_key(log), ["dag_run_id", "task_id"], latest_order())


def normalize_records(records: DataFrame) -> DataFrame:
    """Type records as the 35-column run-metrics table with defaults.

    Null numbers become 0 (measured utilisations stay null); parallelism null
    or 0 becomes 1; null text becomes ''; null status becomes ``success``;
    ``execution_date`` is parsed as ISO text into UTC, else null.
    """
    cols = []
    for field in RUN_METRICS_SCHEMA.fields:
        name, dtype = field.name, field.dataType
        c = F.col(name)
        if name == "execution_date":
            expr = iso_timestamp(c)
        elif name == "parallel_tasks_count":
            expr = F.when(F.coalesce(c, F.lit(0)) == 0, F.lit(1)).otherwise(c)
        elif name == "status":
            expr = F.coalesce(c, F.lit("success"))
        elif name in TEXT_DEFAULTS:
            expr = F.coalesce(c, F.lit(""))
        elif name in KEEP_NULL or isinstance(dtype, T.StringType):
            expr = c
        else:
            expr = F.coalesce(c, F.lit(0).cast(dtype))
        cols.append(expr.cast(dtype).alias(name))
    return records.select(*cols)


def normalized_latest(log: DataFrame) -> DataFrame:
    """The typed run-metrics table: latest record per run and task, normalized."""
    return normalize_records(latest_records(log))


def recent_order() -> tuple[Column, ...]:
    """Newest first: parsed execution date (unparseable last), metric id, logged line."""
    return (
        iso_timestamp(F.col("execution_date")).desc_nulls_last(),
        F.coalesce(F.col("metric_id"), F.lit(0)).desc(),
        F.col("source_file").desc_nulls_last(),
        F.col("line_no").desc_nulls_last(),
    )


def task_prefix() -> Column:
    """The task's short name: the first three characters of ``task_id``."""
    return F.substring(F.col("task_id"), 1, 3)
