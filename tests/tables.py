"""Building small source tables for hand-computed cases."""

from __future__ import annotations

import datetime as dt

from campaignlake.sources.schemas import SOURCE_SCHEMAS

AS_OF = dt.date(2027, 1, 1)


def day(offset: int) -> dt.date:
    """``AS_OF`` shifted by ``offset`` days."""
    return AS_OF + dt.timedelta(days=offset)


def ts(offset: int, hour: int = 12) -> dt.datetime:
    """Noon (or ``hour``) of ``day(offset)``."""
    d = day(offset)
    return dt.datetime(d.year, d.month, d.day, hour)


def make(spark, table: str, rows: list[dict]):
    """A DataFrame of ``table``'s declared schema; unnamed columns are null."""
    schema = SOURCE_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def bank(spark, **tables: list[dict]) -> dict:
    """All source tables, empty unless given."""
    return {name: make(spark, name, tables.get(name, [])) for name in SOURCE_SCHEMAS}
