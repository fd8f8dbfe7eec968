"""The flat-file job over its own four CSV files.

The flat dataset (clients, offers, client_offers, mailing_events as CSV with
headers) has a different schema from the bank tables: text ``is_active``
flags, the segment on the client row, product type and channel on the offer
row, and a text delivery status. This module reads it and builds the same six
reports as ``plans.reports`` does from the bank tables.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlake.sources.io import read_csv, write_csv
from campaignlake.sources.schemas import parse_schema

FLAT_SCHEMAS = {
    "clients": parse_schema(
        "client_id bigint, person_code string, full_name string, birth_date date, gender string, city string, "
        "registration_date date, client_segment string, is_active string"
    ),
    "offers": parse_schema(
        "offer_id bigint, offer_name string, product_type string, campaign_name string, priority int, channel string, "
        "start_date date, end_date date, is_active string"
    ),
    "client_offers": parse_schema(
        "client_offer_id bigint, client_id bigint, offer_id bigint, assigned_date date, score double, "
        "offer_status string, sent_at timestamp"
    ),
    "mailing_events": parse_schema(
        "event_id bigint, client_offer_id bigint, event_type string, event_time timestamp, delivery_status string, error_code string"
    ),
}


def read_flat_dataset(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four flat CSV files ``<folder>/<name>.csv`` with their declared schemas."""
    return {name: read_csv(spark, f"{folder}/{name}.csv", schema) for name, schema in FLAT_SCHEMAS.items()}


def _is_true(c: str) -> F.Column:
    return F.lower(F.col(c)) == "true"


def flat_file_mailing_base(flat: Mapping[str, DataFrame]) -> DataFrame:
    """Assignments joined to active clients and active offers, without expired or rejected ones.

    All columns of the three inputs are kept; the two activity flags are named
    ``client_is_active`` and ``offer_is_active``. A null status stays.
    """
    clients = flat["clients"].where(_is_true("is_active")).withColumnRenamed("is_active", "client_is_active")
    offers = flat["offers"].where(_is_true("is_active")).withColumnRenamed("is_active", "offer_is_active")
    status = F.col("offer_status")
    return (
        flat["client_offers"]
        .join(clients, "client_id")
        .join(offers, "offer_id")
        .where(status.isNull() | ~status.isin("expired", "rejected"))
    )


def flat_file_reports(flat: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The six flat reports: mailing base, counts by channel, product and segment, conversion, delivery errors."""
    base = flat_file_mailing_base(flat)

    def counted(col: str) -> DataFrame:
        return (
            base.where(F.col(col).isNotNull())
            .groupBy(col)
            .agg(F.count("client_offer_id").alias("offers_count"))
            .orderBy(F.col("offers_count").desc(), F.col(col))
        )

    code = F.regexp_replace(F.coalesce(F.col("error_code"), F.lit("")), r"^\s+|\s+$", "")
    errors = (
        flat["mailing_events"]
        .where(F.lower(F.col("delivery_status")) == "failed")
        .withColumn("error_code", code)
        .where(F.col("error_code") != "")
        .groupBy("error_code")
        .agg(F.count("event_id").alias("errors_count"))
        .orderBy(F.col("errors_count").desc(), F.col("error_code"))
    )
    conversion = base.agg(
        F.count_if(F.col("offer_status") == "accepted").alias("accepted"), F.count_if(F.col("offer_status") == "sent").alias("sent")
    ).withColumn("offer_conversion", F.when(F.col("sent") > 0, F.bround(F.col("accepted") / F.col("sent"), 6)).otherwise(0.0))
    return {
        "mailing_base": base,
        "offers_by_channel": counted("channel"),
        "offers_by_product": counted("product_type"),
        "clients_by_segment": base.where(F.col("client_segment").isNotNull())
        .groupBy("client_segment")
        .agg(F.count_distinct("client_id").alias("clients_count"))
        .orderBy(F.col("clients_count").desc(), F.col("client_segment")),
        "offer_conversion": conversion,
        "delivery_errors": errors,
    }


def write_flat_file_reports(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Read the flat dataset under ``folder`` and write the six reports as CSV under ``out``."""
    reports = flat_file_reports(read_flat_dataset(spark, folder))
    return {name: write_csv(df, f"{out}/{name}") for name, df in reports.items()}


RUN_RECORD = (
    "dag_run_id string, execution_date string, clients_rows bigint, offers_rows bigint, client_offers_rows bigint, "
    "mailing_events_rows bigint, extract_time_sec double, transform_time_sec double, load_time_sec double, "
    "total_time_sec double, status string"
)


def flat_file_run(spark: SparkSession, folder: str, out: str, *, run_id: str | None = None) -> DataFrame:
    """The flat-file job end to end over the four CSV files in ``folder``.

    Extract (read and count the inputs), transform and load (write the six
    reports as CSV under ``<out>/reports/``), validate (read every report
    back; a missing one fails the run) and record (append one run record to
    ``<out>/metrics``, with status ``failed`` when any step raised).
    Returns ``report, rows`` as read back.
    """
    run_id = run_id or f"flat_{uuid.uuid4().hex}"
    started = dt.datetime.now(dt.timezone.utc).isoformat()
    counts: dict[str, int | None] = dict.fromkeys(FLAT_SCHEMAS)
    times = {"extract": 0.0, "transform": 0.0, "load": 0.0}
    status, t0, present = "failed", time.monotonic(), []
    try:
        start = time.monotonic()
        flat = read_flat_dataset(spark, folder)
        counts.update({name: df.count() for name, df in flat.items()})
        times["extract"] = time.monotonic() - start
        start = time.monotonic()
        written = {name: write_csv(df, f"{out}/reports/{name}") for name, df in flat_file_reports(flat).items()}
        times["transform"] = time.monotonic() - start
        start = time.monotonic()
        for name, path in written.items():
            present.append((name, spark.read.option("header", True).csv(path).count()))
        times["load"] = time.monotonic() - start
        status = "success"
    finally:
        record = (run_id, started, counts["clients"], counts["offers"], counts["client_offers"], counts["mailing_events"],
                  times["extract"], times["transform"], times["load"], time.monotonic() - t0, status)
        spark.createDataFrame([record], RUN_RECORD).write.mode("append").option("header", True).csv(f"{out}/metrics")
    return spark.createDataFrame(present, "report string, rows bigint")
