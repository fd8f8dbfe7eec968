"""Column-level helpers. All are built-in Spark expressions (JVM side, codegen)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_ago(as_of: dt.date, days: int) -> Column:
    """Midnight of ``as_of - days`` as a zone-less timestamp literal.

    ``ts >= days_ago(as_of, n)`` is the same as ``date(ts) >= as_of - n`` but
    compares the raw column, so the filter is pushed into the Parquet scan.
    """
    return F.lit(as_of - dt.timedelta(days=days)).cast("timestamp_ntz")


def tier(value: Column, steps: Sequence[tuple[float, int]], default: int) -> Column:
    """Points of the first ``(threshold, points)`` step with ``value >= threshold``.

    Steps are checked in the given order (highest threshold first). A null
    value earns ``default``.
    """
    expr = None
    for threshold, points in steps:
        cond = value >= F.lit(threshold)
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return expr.otherwise(F.lit(default)).cast("int")


def safe_ratio(numerator: Column, denominator: Column, default: float = 0.0) -> Column:
    """``numerator / denominator`` as a double, ``default`` when the denominator is not positive."""
    return F.when(denominator > 0, numerator.cast("double") / denominator.cast("double")).otherwise(
        F.lit(default)
    )


def iso_timestamp(text: Column) -> Column:
    """Parse ISO date-time text into a zone-less UTC timestamp; anything else is null.

    Accepts ``YYYY-MM-DD HH:MM[:SS]`` with ``T`` or a space as separator, an
    optional fraction and an optional offset (``Z``, ``+HH:MM``, ``+HHMM``,
    ``+HH``), which is applied. Out-of-range fields, outer spaces and line
    breaks give null. Pure expression work: no Python runs per row.
    """
    s = text
    pattern = (
        r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::([0-5]\d)(?:(\.\d{1,6})\d*)?)?"
        r"(Z|[+-](?:0\d|1[0-8])(?::?[0-5]\d)?)?\z"
    )
    ok = s.rlike(pattern)

    def part(i: int) -> Column:
        return F.regexp_extract(s, pattern, i)

    seconds = F.when(part(6) == "", F.lit("0")).otherwise(part(6))
    secs = F.concat(seconds, part(7)).cast("decimal(16,6)")
    local = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), secs,
    )
    zone = part(8)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(zone, r"[^0-9]", "")
    hours = F.when(F.length(digits) >= 2, F.substring(digits, 1, 2).cast("int")).otherwise(F.lit(0))
    minutes = F.when(F.length(digits) >= 4, F.substring(digits, 3, 2).cast("int")).otherwise(F.lit(0))
    offset_sec = sign * (hours * 3600 + minutes * 60)
    return F.when(ok, F.timestamp_add("SECOND", -offset_sec, local))


def uniform_draw(seed: int, salt: str, *cols: Column) -> Column:
    """A deterministic uniform draw in [0, 1) from a seed, a salt and key columns.

    A hash of the inputs, so the same seed and keys give the same value on any
    cluster, partitioning or run.
    """
    h = F.xxhash64(F.lit(seed), F.lit(salt), *cols)
    return F.pmod(h, F.lit(1_000_000_007)).cast("double") / 1_000_000_007.0


def pick(values: Sequence, u: Column) -> Column:
    """The element of ``values`` selected by a uniform draw ``u`` in [0, 1)."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * len(values)) + 1).cast("int"))


def draw_between(u: Column, lo: float, hi: float) -> Column:
    """Scale a uniform draw to [lo, hi)."""
    return F.lit(lo) + u * F.lit(hi - lo)
