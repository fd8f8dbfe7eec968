"""What operators leave behind: intermediate tables in a shared folder, and memory in workers."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from campaignlake.sources.io import workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back.

    This cuts its lineage in a way that outlives executors, and Spark then
    knows the table's size when it plans joins with it.
    """
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def releasing(work: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """``work`` on the batches of a task, after which the worker gives back the memory that Arrow holds for more.

    Workers outlive their task, and those of several stages wait beside each other.
    """

    @functools.wraps(work)
    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    return run
