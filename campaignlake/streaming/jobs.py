"""Streaming versions of the funnel, screen-view, turnover and run-log marts.

Each job reads one table as a file stream, keeps its aggregate in Spark's
state store (checkpointed, so a restart neither loses nor double-counts
rows) and, after every micro-batch, writes the current result as a new
``batch_id`` partition of its result table. Keyed results run in update
mode: only changed keys leave the state store and are upserted into the
previous version; the funnel needs every assignment's flags for its rollup
and runs in complete mode. A replayed batch rewrites only its own partition
(dynamic partition overwrite) from the same inputs, so writes are
idempotent; readers take the newest partition (``latest_result``).

Repeated ids are dropped with streaming de-duplication. Late rows must still
count, so that state has no watermark; at scale it belongs in the RocksDB
state store provider. The windowed daily count is the exception: it drops
events more than two days late and therefore keeps bounded state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campaignlake.plans.campaigns import funnel_from_flags
from campaignlake.sources.schemas import SOURCE_SCHEMAS
from campaignlake.sources.tables import read_table

BATCH = "batch_id"


def file_stream(spark: SparkSession, folder: str, table: str, *, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` under ``folder`` with its declared schema.

    A table is a file ``<table>.parquet`` or a folder of that name with part
    files. ``glob`` selects files by another name; ``max_files`` caps files
    per micro-batch.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # As a pattern, the path may name a single file too, which a stream refuses otherwise.
    return reader.parquet(f"{folder}/{glob or f'{table}.parque[t]'}")


def _versioned_sink(out: str, build: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        result = build(batch) if build else batch
        (
            result.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(out)
        )

    return write


def _upsert_sink(out: str, keys: list[str], build: Callable[[DataFrame], DataFrame] | None = None):
    """Merge each batch's changed rows by ``keys`` into the newest earlier version.

    The merged table is written as partition ``batch_id``; a replay of the
    same batch merges against the same earlier version, so it is idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = build(batch) if build else batch
        merged = changed
        try:
            earlier = spark.read.parquet(out).where(F.col(BATCH) < batch_id)
        except AnalysisException:
            earlier = None
        if earlier is not None:
            newest = earlier.agg(F.max(BATCH)).scalar()
            previous = earlier.where(F.col(BATCH) == newest).drop(BATCH)
            # Keys may be null (a null screen is its own group), so they match null-safely.
            ck = changed.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
            cond = [previous[k].eqNullSafe(ck[f"_k_{k}"]) for k in keys]
            merged = previous.join(ck, cond, "left_anti").unionByName(changed)
        (
            merged.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(out)
        )

    return write


def _start_upsert(agg: DataFrame, out: str, checkpoint: str, keys: list[str], build=None) -> StreamingQuery:
    return (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_sink(out, keys, build))
        .trigger(availableNow=True)
        .start()
    )


def latest_result(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete version of a streaming result table."""
    df = spark.read.parquet(out)
    newest = df.agg(F.max(BATCH)).scalar()
    return df.where(F.col(BATCH) == newest).drop(BATCH)


def _start(agg: DataFrame, out: str, checkpoint: str, build=None, *, available_now: bool = True) -> StreamingQuery:
    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(_versioned_sink(out, build))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def campaign_funnel_stream(
    events: DataFrame, client_offers: DataFrame, campaigns: DataFrame, out: str, checkpoint: str, *, sent_event: str = "sent", **kw
) -> StreamingQuery:
    """Keep the per-campaign funnel current as mailing events stream in.

    State: per-assignment 0/1 flags (``max`` of event indicators, so repeated
    events change nothing). Each batch rolls the flags up per campaign with
    the static assignment and campaign tables.
    """
    et = F.col("event_type")

    def flag(cond):
        return F.max(F.when(cond, 1).otherwise(0))

    flags = events.groupBy("client_offer_id").agg(
        flag(et == sent_event).alias("is_sent"),
        flag(et == "delivered").alias("is_delivered"),
        flag(et == "opened").alias("is_opened"),
        flag(et == "clicked").alias("is_clicked"),
        flag((et == "failed") | F.col("delivery_status_id").isin(2, 3, 4, 5)).alias("is_failed"),
    )
    return _start(flags, out, checkpoint, lambda b: funnel_from_flags(campaigns, client_offers, b), **kw)


def app_screen_views_stream(clicks: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Per (client, screen): unique views and first and last view times."""
    agg = (
        clicks.dropDuplicates(["app_event_id"])
        .groupBy("client_id", "screen_name")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    return _start_upsert(agg, out, checkpoint, ["client_id", "screen_name"])


def client_turnover_stream(transactions: DataFrame, client_products: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Per client: running successful turnover and transaction count."""
    owners = client_products.select("client_product_id", "client_id").where(F.col("client_id").isNotNull())
    agg = (
        transactions.where(F.col("status") == "successful")
        .dropDuplicates(["transaction_id"])
        .join(owners, "client_product_id")
        .groupBy("client_id")
        .agg(F.sum("amount").alias("turnover"), F.count(F.lit(1)).alias("transactions"))
    )
    return _start_upsert(agg, out, checkpoint, ["client_id"])


def metrics_log_stream(log: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Latest record per (run, task) as task-run records are logged.

    The newest record is ``max`` of a struct ordered by (metric id with null
    as 0, source file, line), an aggregate that merges across batches.
    """
    best = F.max(
        F.struct(
            F.coalesce(F.col("metric_id"), F.lit(0)).alias("k"),
            F.col("source_file"),
            F.col("line_no"),
            F.col("metric_id"),
            F.col("status"),
        )
    ).alias("r")
    agg = log.groupBy("dag_run_id", F.coalesce(F.col("task_id"), F.lit("")).alias("task_id")).agg(best)
    return _start_upsert(
        agg,
        out,
        checkpoint,
        ["dag_run_id", "task_id"],
        lambda b: b.select("dag_run_id", "task_id", "r.metric_id", "r.source_file", "r.line_no", "r.status"),
    )


def daily_app_activity_windowed(clicks: DataFrame, out: str, checkpoint: str, *, lateness: str = "2 days") -> StreamingQuery:
    """App events per client per UTC day in event-time windows.

    Events more than ``lateness`` behind the latest event time seen are
    dropped; a day's count is emitted once the watermark passes the day end
    (append mode), so state stays bounded. Repeats are de-duplicated within
    the watermark.
    """
    # Watermarks need an instant type; the zone-less UTC time is converted field by field.
    ts = F.col("event_time")
    instant = F.make_timestamp_ltz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.extract(F.lit("SECOND"), ts), F.lit("UTC")
    )
    counts = (
        clicks.withColumn("event_instant", instant)
        .withWatermark("event_instant", lateness)
        .dropDuplicatesWithinWatermark(["app_event_id"])
        .groupBy(F.window("event_instant", "1 day").alias("w"), "client_id")
        .agg(F.count(F.lit(1)).alias("events"))
        .select("client_id", F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int")).alias("day"), "events")
    )
    return (
        counts.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .format("parquet")
        .start(out)
    )


# ------------------------------------------------- run-to-completion jobs


def run_to_completion(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def campaign_funnel_stream_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Stream ``mailing_events`` under ``root`` into a funnel table at ``out``; return the final funnel."""
    q = campaign_funnel_stream(
        file_stream(spark, root, "mailing_events"),
        read_table(spark, root, "client_offers"),
        read_table(spark, root, "campaigns"),
        f"{out}/result",
        f"{out}/checkpoint",
    )
    run_to_completion(q)
    return latest_result(spark, f"{out}/result")


def app_screen_views_stream_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    q = app_screen_views_stream(file_stream(spark, root, "app_clickstream"), f"{out}/result", f"{out}/checkpoint")
    run_to_completion(q)
    return latest_result(spark, f"{out}/result")


def client_turnover_stream_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    q = client_turnover_stream(
        file_stream(spark, root, "account_transactions"), read_table(spark, root, "client_products"), f"{out}/result", f"{out}/checkpoint"
    )
    run_to_completion(q)
    return latest_result(spark, f"{out}/result")


def metrics_log_stream_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    q = metrics_log_stream(file_stream(spark, root, "etl_task_metrics"), f"{out}/result", f"{out}/checkpoint")
    run_to_completion(q)
    return latest_result(spark, f"{out}/result")


def daily_app_activity_windowed_job(spark: SparkSession, root: str, out: str) -> DataFrame:
    q = daily_app_activity_windowed(file_stream(spark, root, "app_clickstream"), f"{out}/result", f"{out}/checkpoint")
    run_to_completion(q)
    return spark.read.parquet(f"{out}/result")
