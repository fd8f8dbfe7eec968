"""Turning a mart (tables -> DataFrame) into a job (spark, root) -> DataFrame."""

from __future__ import annotations

import functools
import inspect
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlake import AS_OF
from campaignlake.sources import Tables

Mart = Callable[..., DataFrame]


def table_job(mart: Mart) -> Callable[..., DataFrame]:
    """Wrap ``mart(tables, *, as_of=..., **params)`` as ``job(spark, root, **params)``.

    The job reads the source tables under ``root`` lazily; ``as_of`` defaults to
    ``campaignlake.AS_OF`` for marts that take a business date.
    """
    takes_as_of = "as_of" in inspect.signature(mart).parameters

    @functools.wraps(mart)
    def job(spark: SparkSession, root: str, **params) -> DataFrame:
        if takes_as_of:
            params.setdefault("as_of", AS_OF)
        return mart(Tables(spark, root), **params)

    job.__name__ = f"{mart.__name__}_job"
    job.__qualname__ = job.__name__
    return job


def active_clients(tables: Mapping[str, DataFrame], *cols: str) -> DataFrame:
    """Clients with ``is_active`` true (null is not active)."""
    return tables["bank_clients"].where(F.col("is_active")).select("client_id", *cols)
