"""Jobs that an operator starts by hand: one mart, the run log, or the audiences side by side.

Stored tables are replaced in one step, so that a failed job leaves the old
one readable.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlake import AS_OF
from campaignlake.operators.runlog import normalized_latest
from campaignlake.plans import audiences, mailing, operations
from campaignlake.plans.pipelines import AUDIENCE_STAGE, _log_schema, _run_mart, _task_record, shared_inputs
from campaignlake.sources.io import read_jsonl, register_table, write_parquet
from campaignlake.sources.schemas import SOURCE_SCHEMAS
from campaignlake.sources.tables import Tables
from campaignlake.sources.versions import replace_table

MARTS = {
    **AUDIENCE_STAGE,
    "etl_metrics_aggregation": operations.etl_metrics_aggregation,
    "adaptive_parallelism_recommendation": operations.adaptive_parallelism_recommendation,
    "mailing_base": mailing.mailing_base,
    "campaign_readiness_check": mailing.campaign_readiness_check,
}


def mart_job_run(spark: SparkSession, root: str, out: str, *, mart: str = "client_profile_scoring", as_of: dt.date = AS_OF) -> DataFrame:
    """Build one mart, replace its table ``<out>/marts/<mart>`` whole and make it queryable in SQL by its name.

    A record with the status, rows and seconds is appended to
    ``<out>/run_log``, also for a run that fails, which then raises and leaves
    the old table. An unknown name raises before anything is written. Returns
    ``mart, status, rows_written, total_execution_time_sec`` of the record.
    """
    if mart not in MARTS:
        raise ValueError(f"unknown mart {mart!r}; known are {', '.join(sorted(MARTS))}")
    run_id, start, status, rows = f"{mart}_{uuid.uuid4().hex}", time.monotonic(), "failed", None
    try:
        stored = replace_table(_run_mart(MARTS[mart], Tables(spark, root), as_of), f"{out}/marts/{mart}")
        rows = stored.count()
        stored.createOrReplaceTempView(mart)
        status = "success"
    finally:
        record = _task_record(run_id, mart, status, rows, time.monotonic() - start, as_of)
        spark.createDataFrame([record], _log_schema()).write.mode("append").json(f"{out}/run_log")
    log = spark.read.schema(_log_schema()).json(f"{out}/run_log").where(F.col("dag_run_id") == run_id)
    return log.select(F.col("task_id").alias("mart"), "status", "rows_written", "total_execution_time_sec")


def run_log_import(spark: SparkSession, path: str, out: str, *, limit_files: int | None = None, dag_run_id: str | None = None) -> DataFrame:
    """Replace the run-metrics table ``<out>/etl_execution_metrics`` by the records of the JSON-lines files under ``path``.

    ``limit_files`` reads only the last files by name, ``dag_run_id`` keeps
    one run. Lines that aren't JSON are skipped. Of each run and task the
    latest record stays. Without any record the job raises and the old table
    stays.
    """
    log = read_jsonl(spark, path, SOURCE_SCHEMAS["etl_task_metrics"], file_glob="*", last_files=limit_files, dag_run_id=dag_run_id)
    if log.isEmpty():
        raise ValueError(f"no task-run records under {path}")
    return replace_table(normalized_latest(log), f"{out}/etl_execution_metrics")


AUDIENCES = {
    "credit": audiences.credit_campaign_target_audience,
    "deposit": audiences.deposit_campaign_target_audience,
    "insurance": audiences.insurance_cross_sell_audience,
    "premium": audiences.premium_upgrade_audience,
    "retention": audiences.retention_inactive_clients,
}


def client_audience_membership(spark: SparkSession, root: str, out: str, *, as_of: dt.date = AS_OF) -> DataFrame:
    """``client_id, audiences, audience_count``: which of the five campaign audiences each client is in.

    The audiences are written under ``out`` and made queryable in SQL by the
    names of their marts. They share one rollup of the raw events.
    """
    tables, members = shared_inputs(spark, root, out, as_of), None
    for name, build in AUDIENCES.items():
        stored = register_table(spark, build.__name__, write_parquet(build(tables, as_of=as_of), f"{out}/{build.__name__}"))
        found = stored.select("client_id", F.lit(name).alias("audience"))
        members = found if members is None else members.union(found)
    grouped = members.groupBy("client_id").agg(F.array_sort(F.collect_set("audience")).alias("audiences"))
    return grouped.withColumn("audience_count", F.size("audiences"))
