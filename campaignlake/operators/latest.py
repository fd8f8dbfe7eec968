"""Newest and best row per key.

Both use ``row_number()`` over a key partition; Catalyst turns ``rn = 1`` into a
per-partition group limit (``WindowGroupLimit``), so each task keeps one row per
key before the window is evaluated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order``. Returns ``df``'s columns."""
    rn = "__rn"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def newest_per_key(df: DataFrame, key: str, ts: str, tie_id: str) -> DataFrame:
    """The newest row per ``key``: latest ``ts`` (null is oldest), then highest ``tie_id``."""
    return best_per_key(df, [key], [F.col(ts).desc_nulls_last(), F.col(tie_id).desc_nulls_last()])


def latest_contact(contacts: DataFrame) -> DataFrame:
    """Current contact per client from the versioned contact history."""
    return newest_per_key(contacts, "client_id", "updated_at", "contact_id")


def latest_segment(segments: DataFrame) -> DataFrame:
    """Current segment per client from the versioned segment history."""
    return newest_per_key(segments, "client_id", "updated_at", "segment_id")
