"""End-to-end jobs: loading sources, syncing the run log, the flat-file
report run and the daily marketing batch.

Every job takes an output folder. Marts and reports are written whole
(overwrite); logs are append-only. The returned DataFrames read back what
was written, so their counts are those of the stored data.
"""

from __future__ import annotations

import datetime as dt
import inspect
import time
import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlake import AS_OF
from campaignlake.functions import iso_timestamp
from campaignlake.operators.activity import APP_ROLLUP, ROLLUP, client_day_screen_activity, holding_day_activity
from campaignlake.operators.quality import enforce
from campaignlake.operators.runlog import normalized_latest
from campaignlake.plans import audiences, campaigns, clients, mailing, operations, quality, reports
from campaignlake.sources.io import append_json_by_day, conform_table, read_csv, register_table, write_csv, write_parquet
from campaignlake.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES, parse_schema
from campaignlake.sources.tables import Tables, table_path


def source_table_load(spark: SparkSession, root: str, out: str, *, tables: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """Conform each source table to its declared schema, write it as Snappy
    Parquet under ``<out>/<table>/`` and register it for SQL by name.

    Returns ``table_name, rows, columns`` read back from the written tables.
    """
    counts = []
    for name in tables:
        conformed = conform_table(spark.read.parquet(table_path(root, name)), name)
        path = write_parquet(conformed, f"{out}/{name}")
        stored = register_table(spark, name, path)
        counts.append(
            stored.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows", F.lit(len(SOURCE_SCHEMAS[name].fields)).alias("columns")
            )
        )
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def metrics_log_sync(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load the raw task-run log into the typed run-metrics table at ``<out>/etl_execution_metrics``.

    Raises ``ValueError`` when the log holds no records. Returns one row:
    kept rows, raw rows, distinct runs and the last five run ids (ascending).
    """
    raw = Tables(spark, root)["etl_task_metrics"]
    if raw.limit(1).count() == 0:
        raise ValueError("the task-run log holds no records")
    path = write_parquet(normalized_latest(raw), f"{out}/etl_execution_metrics")
    kept = spark.read.parquet(path)
    last_five = kept.select("dag_run_id").distinct().orderBy(F.col("dag_run_id").desc()).limit(5)
    one = spark.range(1)
    return one.select(
        kept.agg(F.count(F.lit(1))).scalar().alias("rows"),
        raw.agg(F.count(F.lit(1))).scalar().alias("raw_rows"),
        kept.agg(F.count_distinct("dag_run_id")).scalar().alias("dag_runs"),
        last_five.agg(F.sort_array(F.collect_list("dag_run_id"))).scalar().alias("sample_run_ids"),
    )


LOG_DAY_SCHEMA = "day date, records bigint"


def metrics_log_by_day(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Append every raw run-log row as JSON lines under ``<out>/day=<UTC day>/``.

    Returns records per day as stored (all appends so far, so appending the
    same input again doubles each count).
    """
    raw = Tables(spark, root)["etl_task_metrics"]
    append_json_by_day(raw.withColumn("day", F.to_date(iso_timestamp(F.col("execution_date")))), out)
    stored = spark.read.schema(raw.schema.add("day", "date")).json(out)
    return stored.groupBy("day").agg(F.count(F.lit(1)).alias("records"))


# ------------------------------------------------------------ flat reports

RUN_RECORD_SCHEMA = parse_schema(
    "run_id string, run_date date, clients_rows bigint, offers_rows bigint, client_offers_rows bigint, "
    "mailing_events_rows bigint, extract_time_sec double, transform_time_sec double, load_time_sec double, "
    "total_time_sec double, status string"
)


def write_flat_reports(tables: Mapping[str, DataFrame], out: str) -> dict[str, str]:
    """Write the six flat reports as CSV with a header under ``<out>/<report>/``."""
    return {name: write_csv(build(tables), f"{out}/{name}") for name, build in reports.FLAT_REPORTS.items()}


def _report_schema(tables: Mapping[str, DataFrame], name: str):
    return reports.FLAT_REPORTS[name](tables).schema


def outputs_present(spark: SparkSession, tables: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Per expected report: whether it reads back and its data rows (header excluded)."""
    rows = []
    for name in reports.FLAT_REPORTS:
        try:
            n = read_csv(spark, f"{out}/{name}", _report_schema(tables, name)).count()
            rows.append((name, True, n))
        except AnalysisException:
            rows.append((name, False, None))
    return spark.createDataFrame(rows, "report string, present boolean, rows bigint")


def report_outputs_present(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the six flat reports, then confirm each reads back; raise when one is missing."""
    tables = Tables(spark, root)
    write_flat_reports(tables, f"{out}/reports")
    present = outputs_present(spark, tables, f"{out}/reports")
    missing = [r["report"] for r in present.collect() if not r["present"]]
    if missing:
        raise FileNotFoundError(f"reports not written: {', '.join(missing)}")
    return present


def flat_report_run(spark: SparkSession, root: str, out: str, *, run_date: dt.date = AS_OF) -> DataFrame:
    """The flat-file job end to end: extract, build and write six reports,
    check they read back, and append a run record to ``<out>/run_log``.

    A failing run still appends its record, with status ``failed``, and then
    re-raises. Returns ``report, rows`` as read back.
    """
    run_id = f"flat_{uuid.uuid4().hex}"
    times = {"extract": 0.0, "transform": 0.0, "load": 0.0}
    counts = {k: None for k in ("bank_clients", "offers", "client_offers", "mailing_events")}
    status = "failed"
    t0 = time.monotonic()
    try:
        tables = Tables(spark, root)
        start = time.monotonic()
        for name in counts:
            counts[name] = tables[name].count()
        times["extract"] = time.monotonic() - start
        start = time.monotonic()
        write_flat_reports(tables, f"{out}/reports")
        times["transform"] = time.monotonic() - start
        start = time.monotonic()
        present = outputs_present(spark, tables, f"{out}/reports").collect()
        times["load"] = time.monotonic() - start
        missing = [r["report"] for r in present if not r["present"]]
        if missing:
            raise FileNotFoundError(f"reports not written: {', '.join(missing)}")
        status = "success"
    finally:
        record = (
            run_id,
            run_date,
            counts["bank_clients"],
            counts["offers"],
            counts["client_offers"],
            counts["mailing_events"],
            times["extract"],
            times["transform"],
            times["load"],
            time.monotonic() - t0,
            status,
        )
        spark.createDataFrame([record], RUN_RECORD_SCHEMA).write.mode("append").json(f"{out}/run_log")
    return spark.createDataFrame([(r["report"], r["rows"]) for r in present], "report string, rows bigint")


# ------------------------------------------------------------ daily batch

AUDIENCE_STAGE: dict[str, Callable[..., DataFrame]] = {
    "credit_campaign_target_audience": audiences.credit_campaign_target_audience,
    "deposit_campaign_target_audience": audiences.deposit_campaign_target_audience,
    "insurance_cross_sell_audience": audiences.insurance_cross_sell_audience,
    "premium_upgrade_audience": audiences.premium_upgrade_audience,
    "retention_inactive_clients": audiences.retention_inactive_clients,
    "client_profile_scoring": clients.client_profile_scoring,
    "client_best_channel": clients.client_best_channel,
    "campaign_performance_dashboard": campaigns.campaign_performance_dashboard,
    "product_conversion_analysis": campaigns.product_conversion_analysis,
    "delivery_failure_analysis": campaigns.delivery_failure_analysis,
    "app_behavior_offer_recommendation": clients.app_behavior_offer_recommendation,
    "transaction_behavior_segmentation": clients.transaction_behavior_segmentation,
    "high_value_clients_top1000": clients.high_value_clients_top1000,
    "duplicate_client_offers": campaigns.duplicate_client_offers,
    "expired_offer_cleanup_candidate": campaigns.expired_offer_cleanup_candidate,
    "campaign_event_funnel": campaigns.campaign_event_funnel,
}


def shared_inputs(spark: SparkSession, root: str, out: str, as_of: dt.date) -> Tables:
    """The source tables, with what many marts aggregate from them written once under ``out``.

    These are the de-duplicated holding-day rollup of transactions, the same
    for app events by client, day and screen, and the per-client features.
    """
    tables = Tables(spark, root)
    rollups = {
        ROLLUP: write_parquet(holding_day_activity(tables["account_transactions"]), f"{out}/{ROLLUP}"),
        APP_ROLLUP: write_parquet(client_day_screen_activity(tables["app_clickstream"]), f"{out}/{APP_ROLLUP}"),
    }
    rolled = {name: spark.read.parquet(path) for name, path in rollups.items()}
    features = write_parquet(clients.client_activity_features(Tables(spark, root, rolled), as_of=as_of), f"{out}/client_activity_features")
    return Tables(spark, root, {**rolled, "client_activity_features": spark.read.parquet(features)})


def _run_mart(build, tables, as_of):
    return build(tables, as_of=as_of) if "as_of" in inspect.signature(build).parameters else build(tables)


def _task_record(run_id: str, task: str, status: str, rows: int | None, seconds: float, as_of: dt.date) -> dict:
    return {
        "task_id": task,
        "dag_run_id": run_id,
        "execution_date": dt.datetime.now(dt.timezone.utc).isoformat(),
        "total_execution_time_sec": seconds,
        "rows_written": rows,
        "spark_app_name": f"{task}_app",
        "status": status,
        "business_date": as_of.isoformat(),
    }


def daily_marketing_run(spark: SparkSession, root: str, out: str, *, as_of: dt.date = AS_OF) -> DataFrame:
    """The daily batch: audience and campaign marts, ``post_audience`` gate,
    run-log sync, metrics marts and ``post_metrics`` gate.

    Transactions and app events are de-duplicated and rolled up once, per
    holding and day (``holding_day_activity``) and per client, screen and day
    (``client_day_screen_activity``); the marts aggregate those rollups
    instead of re-reading the raw tables.

    Each mart is written whole under ``<out>/marts/<mart>/`` (a failed write
    leaves no partial files: Spark commits task output only on job success).
    One run-metrics record per mart task, with its real status and row count,
    is appended to ``<out>/run_log``. A failing gate raises and the job
    returns nothing. Returns ``mart, rows`` as written.
    """
    run_id = f"daily_{as_of.isoformat()}_{uuid.uuid4().hex[:8]}"
    tables = Tables(spark, root)
    written: dict[str, int] = {}
    log: list[dict] = []

    def build_stage(stage: Mapping[str, Callable[..., DataFrame]], src: Mapping[str, DataFrame]) -> None:
        for name, build in stage.items():
            start = time.monotonic()
            try:
                path = write_parquet(_run_mart(build, src, as_of), f"{out}/marts/{name}")
                written[name] = spark.read.parquet(path).count()
                log.append(_task_record(run_id, name, "success", written[name], time.monotonic() - start, as_of))
            except Exception:
                log.append(_task_record(run_id, name, "failed", None, time.monotonic() - start, as_of))
                raise

    def read_mart(name: str) -> DataFrame:
        return spark.read.parquet(f"{out}/marts/{name}")

    try:
        staged = shared_inputs(spark, root, f"{out}/marts", as_of)
        build_stage(AUDIENCE_STAGE, staged)
        enforce(
            quality.audience_checks(
                read_mart("credit_campaign_target_audience"),
                read_mart("client_profile_scoring"),
                read_mart("campaign_performance_dashboard"),
                read_mart("high_value_clients_top1000"),
            )
        )
        metrics_log_sync(spark, root, f"{out}/marts").collect()
        synced = spark.read.parquet(f"{out}/marts/etl_execution_metrics")
        summary = operations.aggregate_run_metrics(synced)
        build_stage({"etl_metrics_aggregation": lambda _t: summary}, tables)
        recommendation = operations.recommend_parallelism(read_mart("etl_metrics_aggregation"))
        build_stage({"adaptive_parallelism_recommendation": lambda _t: recommendation}, tables)
        enforce(quality.metrics_checks(read_mart("etl_metrics_aggregation"), read_mart("adaptive_parallelism_recommendation")))
    finally:
        if log:
            records = spark.createDataFrame(log, _log_schema())
            append_json_by_day(records.withColumn("day", F.substring("execution_date", 1, 10)), f"{out}/run_log")
    return spark.createDataFrame(list(written.items()), "mart string, rows bigint")


def _log_schema():
    return parse_schema(
        "task_id string, dag_run_id string, execution_date string, total_execution_time_sec double, "
        "rows_written bigint, spark_app_name string, status string, business_date string"
    )


def daily_mailing_run(spark: SparkSession, root: str, out: str, *, as_of: dt.date = AS_OF) -> DataFrame:
    """The batch's mailing stage: mailing base, send schedule and campaign
    readiness, each written whole under ``<out>/marts/``, then the
    ``post_mailing`` gate over the written marts.

    The schedule and readiness marts read the written mailing base, so it is
    computed once. A failing gate raises. Returns ``mart, rows`` as written.
    """
    tables = Tables(spark, root)
    written: dict[str, int] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        path = write_parquet(df, f"{out}/marts/{name}")
        stored = spark.read.parquet(path)
        written[name] = stored.count()
        return stored

    base = write("mailing_base", mailing.mailing_base(tables, as_of=as_of))
    schedule = write("mailing_schedule_optimization", mailing.schedule_mailings(base))
    ready = write("campaign_readiness_check", mailing.readiness(tables, base, as_of))
    enforce(quality.mailing_checks(base, schedule, ready))
    return spark.createDataFrame(list(written.items()), "mart string, rows bigint")


def write_run_reports(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write one nested JSON report per logged run (``run_report``) under ``out``, replacing earlier ones.

    Returns the reports read back with the same nested schema.
    """
    report = operations.run_report(Tables(spark, root))
    report.write.mode("overwrite").json(out)
    return spark.read.schema(report.schema).json(out)
