"""Event tables stored by day, loaded bit by bit without repeats."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignlake.sources.schemas import SOURCE_SCHEMAS
from campaignlake.sources.versions import new_load, publish, published

#: The id and the time of each event table.
EVENT_TABLES = {
    "account_transactions": ("transaction_id", "transaction_date"),
    "app_clickstream": ("app_event_id", "event_time"),
    "mailing_events": ("event_id", "event_time"),
}


def archived_events(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The stored events of table ``name``, with the ``day`` they happened and their ``load``."""
    schema = T.StructType([*SOURCE_SCHEMAS[name], T.StructField("day", T.DateType()), T.StructField("load", T.StringType())])
    loads = published(spark, f"{out}/{name}")
    if not loads:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out}/{name}/data").where(F.col("load").isin(loads))


def load_events(events: DataFrame, out: str, name: str) -> None:
    """Store those of ``events`` that table ``name`` under ``out`` doesn't hold yet, by the UTC day they happened.

    Rows with the same id are copies. Only new events are written, as further
    files of their days; they count once all are there. So loading the same
    events again, or after a stop, neither loses nor repeats any.
    """
    key, time = EVENT_TABLES[name]
    spark, load = events.sparkSession, new_load()
    dated = events.withColumn("day", F.to_date(time))
    # Copies happened on the same day, so only days of this load are looked up.
    days = [r.day for r in dated.select("day").distinct().collect()]
    held = archived_events(spark, out, name).where(F.col("day").isin([d for d in days if d]) | F.col("day").isNull()).select(key)
    fresh = dated.join(held, key, "left_anti").dropDuplicates([key])
    # Few files for each day, but several for a day with very many events.
    placed = fresh.select(*events.columns, "day", F.lit(load).alias("load")).hint("rebalance", "day")
    placed.write.mode("append").partitionBy("day", "load").parquet(f"{out}/{name}/data")
    publish(spark, f"{out}/{name}", load)


def event_archive_load(tables: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Load transactions, app events and mailing events into their archives under ``out``; returns stored events per table and day."""
    counts = []
    for name in EVENT_TABLES:
        load_events(tables[name], out, name)
        stored = archived_events(tables[name].sparkSession, out, name)
        counts.append(stored.groupBy(F.lit(name).alias("table_name"), "day").agg(F.count("*").alias("events")))
    return counts[0].union(counts[1]).union(counts[2])
