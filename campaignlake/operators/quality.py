"""Data-quality checks: each yields rows of (group, check, observed, passed).

A check passes when ``observed`` is 0. Checks on one table are computed in one
aggregate (plus one per uniqueness key), not one job per check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = "group string, check string, observed bigint, passed boolean"


class QualityGateError(RuntimeError):
    """Raised when a quality gate has a failing check."""


def _row(group: str, check: str, observed: Column) -> Column:
    return F.struct(F.lit(group).alias("group"), F.lit(check).alias("check"), observed.cast("bigint").alias("observed"))


def table_checks(df: DataFrame, group: str, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """Evaluate aggregate ``(name, observed)`` checks on ``df`` in one pass."""
    packed = df.agg(F.array(*[_row(group, name, obs) for name, obs in checks]).alias("r"))
    return packed.select(F.explode("r").alias("r")).select("r.*")


def not_empty() -> Column:
    """1 if the table has no rows, else 0."""
    return (F.count(F.lit(1)) == 0).cast("bigint")


def null_rows(*cols: str) -> Column:
    """Rows with a null in any of ``cols``."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return F.count_if(cond)


def max_rows(n: int) -> Column:
    """1 if the table has more than ``n`` rows."""
    return (F.count(F.lit(1)) > n).cast("bigint")


def invalid_values(col: str, allowed: Sequence[str]) -> Column:
    """Rows whose ``col`` is null or not one of ``allowed``."""
    return F.count_if(F.col(col).isNull() | ~F.col(col).isin(list(allowed)))


def out_of_range(col: str, lo: int, hi: int) -> Column:
    """Rows whose ``col`` is null or outside ``lo..hi``."""
    return F.count_if(F.col(col).isNull() | ~F.col(col).between(lo, hi))


def duplicate_keys(df: DataFrame, group: str, check: str, keys: Sequence[str]) -> DataFrame:
    """Number of key values occurring more than once."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return dup.agg(_row(group, check, F.count(F.lit(1))).alias("r")).select("r.*")


def finish(parts: Sequence[DataFrame]) -> DataFrame:
    """Union check rows and add ``passed``."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("observed") == 0).select("group", "check", "observed", "passed")


def enforce(report: DataFrame) -> DataFrame:
    """Evaluate a (small) check report; raise ``QualityGateError`` on a failure.

    Returns the evaluated report as a DataFrame, one row per check.
    """
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        detail = ", ".join(f"{r['check']}={r['observed']}" for r in failed)
        raise QualityGateError(f"quality gate {rows[0]['group']} failed: {detail}")
    spark: SparkSession = report.sparkSession
    return spark.createDataFrame(rows, REPORT_SCHEMA)
