"""Marking past-due assignments as expired without rewriting the assignment table.

The files of ``client_offers`` stay as they are. A table beside them, much
smaller, lists the assignments that expired and the date of the run that
found them; ``current_assignments`` lays it over the stored rows. A run adds
only what newly expired, in one step, so one that stops midway changes
nothing and a repeated one adds nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlake.plans.campaigns import expires_now
from campaignlake.sources.versions import new_load, publish, published

EXPIRY = "expired_id long, expired_until date, expired_on date"


def expiries(spark: SparkSession, folder: str) -> DataFrame:
    """The assignments marked as expired in ``folder``; empty if there are none yet."""
    loads = published(spark, folder)
    if not loads:
        return spark.createDataFrame([], EXPIRY)
    return spark.read.schema(EXPIRY).parquet(*[f"{folder}/data/{load}" for load in loads])


def _own_mark() -> Column:
    """An id may be missing or repeated; with the end date, each row finds its own mark."""
    return F.col("client_offer_id").eqNullSafe(F.col("expired_id")) & (F.col("valid_until") == F.col("expired_until"))


def expire_assignments(client_offers: DataFrame, folder: str, *, as_of: dt.date) -> int:
    """Mark open assignments that ended before ``as_of``; returns how many marks were added."""
    spark = client_offers.sparkSession
    due = client_offers.where(expires_now(as_of)).select("client_offer_id", "valid_until").distinct()
    load = new_load()
    (
        due.join(expiries(spark, folder), _own_mark(), "left_anti")
        .select(F.col("client_offer_id").alias("expired_id"), F.col("valid_until").alias("expired_until"), F.lit(as_of).alias("expired_on"))
        .write.parquet(f"{folder}/data/{load}")
    )
    added = spark.read.schema(EXPIRY).parquet(f"{folder}/data/{load}").count()
    if added:
        publish(spark, folder, load)
    return added


def current_assignments(client_offers: DataFrame, folder: str) -> DataFrame:
    """The assignments with their status of now, and ``expired_on`` for those that a run marked.

    A stored status that has since become accepted, rejected or expired stands.
    """
    expired = expires_now(F.col("expired_on"))
    return (
        client_offers.join(expiries(client_offers.sparkSession, folder), _own_mark(), "left")
        .withColumns(
            {
                "offer_status": F.when(expired, F.lit("expired")).otherwise(F.col("offer_status")),
                "expired_on": F.when(expired, F.col("expired_on")),
            }
        )
        .drop("expired_id", "expired_until")
    )


def offer_status_expiry_merge(tables: Mapping[str, DataFrame], folder: str, *, as_of: dt.date) -> DataFrame:
    """Expire past-due assignments; each assignment's status then, and whether the run of ``as_of`` expired it."""
    expire_assignments(tables["client_offers"], folder, as_of=as_of)
    return current_assignments(tables["client_offers"], folder).select(
        "client_offer_id", "offer_status", F.coalesce(F.col("expired_on") == F.lit(as_of), F.lit(False)).alias("expired_now")
    )
