"""Broadcasting only sides whose size is checked.

A side is broadcast only when it is derived from catalogue tables whose
estimated size (Catalyst's plan statistics, the on-disk size for a plain
scan; no Spark job runs) is within a bound. The derived side holds at most
as many rows as those inputs (filters, per-key choices, many-to-one joins),
so their size bounds it. Beyond the bound the side is left to Spark, which
plans a shuffle join (or a broadcast, if its own estimate allows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df``'s optimized plan."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def bounded_broadcast(df: DataFrame, *sources: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when ``sources`` (default ``df``) are within ``max_bytes``, else unchanged."""
    if sum(estimated_bytes(s) for s in (sources or (df,))) <= max_bytes:
        return F.broadcast(df)
    return df
