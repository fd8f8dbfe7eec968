"""Schema conformance, readers and sinks.

Sinks write whole tables: an overwrite replaces the target folder in one
Spark job, and callers never overwrite a path that the same plan reads.
Output folders for jobs that need scratch or result space come from
``workspace``, which lives under the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignlake.sources.schemas import SOURCE_SCHEMAS

def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``, else the context's checkpoint dir)."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    return path.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared folder: rows are written reliably and lineage is cut.

    When the context has no checkpoint folder yet, it is pointed at the
    session's ``spark.checkpoint.dir``; no folder is invented.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/campaignlake/{name}/{uuid.uuid4().hex}"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order, cast by name; missing ones are null, extras dropped."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif df.schema[src].dataType == f.dataType:
            cols.append(F.col(src).alias(f.name))
        else:
            cols.append(F.col(src).try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def conform_table(df: DataFrame, table: str) -> DataFrame:
    """``conform`` to a source table's declared schema; an unknown table passes through."""
    schema = SOURCE_SCHEMAS.get(table)
    return df if schema is None else conform(df, schema)


def write_parquet(df: DataFrame, path: str, *, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Snappy Parquet to ``path``; returns ``path``."""
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read UTF-8 CSV with a header; an empty field is null, and quoted fields may hold line breaks."""
    return spark.read.csv(path, schema=schema, header=True, escape='"', encoding="UTF-8", mode="PERMISSIVE", multiLine=True)


def write_csv(df: DataFrame, path: str, *, mode: str = "overwrite") -> str:
    """Write ``df`` as CSV with a header row and no index column; text keeps its outer spaces."""
    df.write.mode(mode).csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return path


def read_jsonl(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    *,
    file_glob: str = "*.jsonl",
    last_files: int | None = None,
    dag_run_id: str | None = None,
) -> DataFrame:
    """Read JSON-lines files with a declared schema, skipping blank lines and those that aren't JSON.

    A value that doesn't fit its column's type is null, and its record stays.
    ``last_files`` reads only the last N files by name, whatever they hold;
    ``dag_run_id`` keeps one run. Files are found in all folders below
    ``path``, whose names don't count.
    """
    paths = [path]
    if last_files is not None:
        # Only the listing is read here, not the files.
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", file_glob).load(path).select("path")
        paths = [r.path for r in listed.orderBy(F.substring_index("path", "/", -1).desc(), F.desc("path")).limit(last_files).collect()]
    flat = [f for f in schema.fields if isinstance(f.dataType, T.AtomicType)]
    as_text = T.StructType([T.StructField(f.name, T.StringType() if f in flat else f.dataType) for f in schema.fields])
    record = F.from_json("value", as_text.add("_broken", T.StringType()), {"columnNameOfCorruptRecord": "_broken"})
    df = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", file_glob)
        .text(paths)
        .where(F.trim("value") != "")
        .select(record.alias("record"))
        .where("record is not null and record._broken is null")
        .select(
            *[F.col(f"record.{f.name}").try_cast(f.dataType).alias(f.name) if f in flat else F.col(f"record.{f.name}") for f in schema.fields],
        )
    )
    if dag_run_id is not None:
        df = df.where(F.col("dag_run_id") == dag_run_id)
    return df


def append_json_by_day(df: DataFrame, path: str, day: str = "day") -> str:
    """Append ``df`` as JSON lines under one folder per value of ``day``; earlier days are untouched."""
    df.write.mode("append").partitionBy(day).json(path)
    return path


def register_table(spark: SparkSession, name: str, path: str, *, persistent: bool = False) -> DataFrame:
    """Make the Parquet table at ``path`` queryable by ``name`` in SQL.

    By default a session view; ``persistent`` registers an external table in
    the session catalog, replacing an earlier definition.
    """
    if persistent:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet")
        return spark.table(name)
    df = spark.read.parquet(path)
    df.createOrReplaceTempView(name)
    return df


NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"
EPOCH_NTZ = "1970-01-01 00:00:00"


def repair_parquet_types(spark: SparkSession, src: str, table: str, out: str) -> str:
    """Rewrite a table's Parquet files so column types match its declared schema.

    Nanosecond timestamps (which Spark otherwise refuses) are read as
    integers and turned into zone-less microsecond timestamps; every other
    column is conformed by name (``conform_table``). The result goes to a
    new path ``out``; ``src`` is never overwritten.
    """
    schema = SOURCE_SCHEMAS[table]
    previous = spark.conf.get(NANOS_AS_LONG, "false")
    spark.conf.set(NANOS_AS_LONG, "true")
    try:
        raw = spark.read.parquet(src)
        types = dict(raw.dtypes)
        fixed = raw
        for f in schema.fields:
            if isinstance(f.dataType, T.TimestampNTZType) and types.get(f.name) == "bigint":
                micros = F.expr(f"(`{f.name}` - pmod(`{f.name}`, 1000)) div 1000")
                fixed = fixed.withColumn(f.name, F.timestamp_add("MICROSECOND", micros, F.lit(EPOCH_NTZ).cast("timestamp_ntz")))
        write_parquet(conform_table(fixed, table), out)
    finally:
        spark.conf.set(NANOS_AS_LONG, previous)
    return out
