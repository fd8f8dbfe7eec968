"""Distinct counting in one pass and bounded memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, keys: Sequence[str], value: str, *, precision: int = 16, out: str = "approx") -> DataFrame:
    """Per ``keys``, the estimated number of different non-null values of ``value``.

    Each group keeps one HyperLogLog sketch of ``2 ** precision`` registers,
    merged before and after the shuffle. Small groups are held sparsely and
    come out nearly exact; at precision 16 the standard error of large ones is
    about 0.4 percent.
    """
    sketch = F.hll_sketch_agg(value, precision)
    return df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.hll_sketch_estimate(sketch).cast("double").alias(out))
