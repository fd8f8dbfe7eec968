"""Reading the source tables.

``Tables`` is a lazy mapping from table name to ``DataFrame``. Each table is
read once per session object with its declared schema, so projections and
filters of the marts reach the Parquet scan (column pruning, pushed filters).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from campaignlake.sources.schemas import SOURCE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of a source table under ``root``: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(root, name))


class Tables(Mapping[str, DataFrame]):
    """Lazily loaded source tables under one root folder.

    Tests and callers may also pass a plain ``dict`` of DataFrames to any
    mart; marts only index by table name.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __contains__(self, name: object) -> bool:
        return name in self._frames or name in SOURCE_SCHEMAS

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SOURCE_SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_SCHEMAS)

    def __len__(self) -> int:
        return len(SOURCE_SCHEMAS)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of this mapping with ``name`` replaced by ``df``."""
        frames = dict(self._frames)
        frames[name] = df
        return Tables(self.spark, self.root, frames)
