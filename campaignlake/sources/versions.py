"""Stored tables that change in one step.

Data is written first, to files that no reader looks at yet. A publication,
one small file, then makes it part of the table. A job that stops midway
leaves the table as it was, and its files unread. One job at a time may
change a table.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

PUBLICATION = "load string, published_ns long"


def new_load() -> str:
    """A name for data that is about to be written."""
    return f"load-{uuid.uuid4().hex}"


def publish(spark: SparkSession, table: str, load: str) -> None:
    """Make ``load`` part of the table in folder ``table``."""
    spark.createDataFrame([(load, time.time_ns())], PUBLICATION).coalesce(1).write.mode("append").json(f"{table}/published")


def published(spark: SparkSession, table: str) -> list[str]:
    """The loads of a table, oldest first; none if it doesn't exist."""
    try:
        loads = spark.read.schema(PUBLICATION).json(f"{table}/published").orderBy("published_ns").collect()
    except AnalysisException:
        return []
    return [r.load for r in loads]


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Replace the table in folder ``table`` by ``df``, which may read the old one; returns it as stored."""
    load = new_load()
    df.write.parquet(f"{table}/data/{load}")
    publish(df.sparkSession, table, load)
    return current_table(df.sparkSession, table)


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """The table that was last stored in folder ``table``."""
    loads = published(spark, table)
    if not loads:
        raise FileNotFoundError(f"no table in {table}")
    return spark.read.parquet(f"{table}/data/{loads[-1]}")
