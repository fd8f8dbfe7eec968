"""Round trips of the readers, sinks and schema conformance."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from campaignlake.functions import iso_timestamp
from campaignlake.plans import pipelines
from campaignlake.sources.io import conform, read_csv, read_jsonl, write_csv, write_parquet
from campaignlake.sources.schemas import RUN_METRIC_COLUMNS, SOURCE_SCHEMAS, parse_schema


def test_conform_adds_casts_orders_and_drops(spark):
    df = spark.createDataFrame([("7", "x", 1.5)], "offer_id string, extra string, interest_rate double")
    out = conform(df, SOURCE_SCHEMAS["offers"])
    assert out.columns == [f.name for f in SOURCE_SCHEMAS["offers"].fields]
    row = out.collect()[0]
    assert row["offer_id"] == 7 and row["interest_rate"] == 1.5 and row["offer_name"] is None
    assert dict(out.dtypes)["offer_id"] == "bigint"


def test_csv_round_trip_keeps_header_nulls_and_quotes(spark, scratch):
    schema = parse_schema("id bigint, name string, amount double")
    df = spark.createDataFrame([(1, 'a "quoted", name', 2.5), (2, None, None), (3, " outer spaces ", 1.0), (4, "two\nlines", 0.5)], schema)
    path = write_csv(df, os.path.join(scratch, "r"))
    back = read_csv(spark, path, schema)
    assert sorted(back.collect()) == sorted(df.collect())
    first = [l for f in os.listdir(path) if f.endswith(".csv") for l in open(os.path.join(path, f))][0]
    assert first.strip() == "id,name,amount"


def test_jsonl_skips_blank_and_broken_lines(spark, scratch):
    folder = os.path.join(scratch, "log", "2025-01-01")
    os.makedirs(folder)
    good = {"metric_id": 5, "task_id": "q01_x", "dag_run_id": "r"}
    with open(os.path.join(folder, "etl_metrics_a.jsonl"), "w") as fh:
        fh.write(json.dumps(good) + "\n\n{broken json\n" + json.dumps(dict(good, metric_id=9)) + "\n")
    with open(os.path.join(folder, "etl_metrics_b.jsonl"), "w") as fh:
        fh.write(json.dumps(dict(good, dag_run_id="other")) + "\n")
    schema = parse_schema(RUN_METRIC_COLUMNS)
    rows = read_jsonl(spark, os.path.join(scratch, "log"), schema).collect()
    assert sorted(r["metric_id"] for r in rows) == [5, 5, 9]
    odd = os.path.join(scratch, "odd")
    os.makedirs(odd)
    with open(os.path.join(odd, "etl_metrics_c.jsonl"), "w") as fh:
        fh.write(json.dumps(dict(good, rows_clients="n/a", task_load=2.5)) + "\n")
    kept = read_jsonl(spark, odd, schema).collect()
    assert [(r["metric_id"], r["rows_clients"], r["task_load"]) for r in kept] == [(5, None, 2.5)]
    last = read_jsonl(spark, os.path.join(scratch, "log"), schema, last_files=1).collect()
    assert [r["dag_run_id"] for r in last] == ["other"]
    one_run = read_jsonl(spark, os.path.join(scratch, "log"), schema, dag_run_id="r").collect()
    assert len(one_run) == 2


def test_parquet_overwrite_replaces_whole_table(spark, scratch):
    path = os.path.join(scratch, "t")
    write_parquet(spark.range(10), path)
    write_parquet(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3


def test_source_table_load_keeps_every_row_and_registers(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    out = pipelines.source_table_load(spark, root, scratch, tables=("bank_clients", "account_transactions"))
    got = {r["table_name"]: (r["rows"], r["columns"]) for r in out.collect()}
    raw = spark.read.parquet(os.path.join(root, "account_transactions.parquet")).count()
    assert got["account_transactions"] == (raw, 9)
    assert spark.sql("SELECT count(*) AS n FROM bank_clients").collect()[0]["n"] == got["bank_clients"][0]
    stored = spark.read.parquet(os.path.join(scratch, "account_transactions"))
    assert dict(stored.dtypes)["transaction_date"] == "timestamp_ntz"


def test_iso_timestamp_forms(spark):
    cases = {
        "2025-03-01T10:00:00+02:00": dt.datetime(2025, 3, 1, 8),
        "2025-03-01 10:00:00": dt.datetime(2025, 3, 1, 10),
        "2025-03-01T10:00:00.5Z": dt.datetime(2025, 3, 1, 10, 0, 0, 500000),
        "2025-03-01T23:30:00-0130": dt.datetime(2025, 3, 2, 1),
        "n/a": None,
        "2025-03-01 10:0099": None,
        "2025-03-01 10:00:00+99:99": None,
        "2025-13-01 00:00:00": None,
        " 2025-03-01 10:00:00": None,
        "2025-03-01 10:00:00\n": None,
        "2025-03-01 10:00:60": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", iso_timestamp(F.col("t")).alias("ts")).collect()}
    for text, expected in cases.items():
        assert got[text] == expected, text
    assert got[None] is None


def test_repair_nanosecond_timestamps(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from campaignlake.sources.io import repair_parquet_types

    stamp = dt.datetime(2025, 5, 1, 10, 30, 15, 123456)
    table = pa.table(
        {
            "event_id": pa.array([1, 2], pa.int32()),
            "client_offer_id": pa.array([7, 8], pa.int64()),
            "event_type": ["sent", "opened"],
            "event_time": pa.array([stamp, None], pa.timestamp("ns")),
        }
    )
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    pq.write_table(table, os.path.join(src, "part.parquet"))
    out = repair_parquet_types(spark, src, "mailing_events", os.path.join(scratch, "out"))
    back = spark.read.parquet(out)
    assert dict(back.dtypes)["event_time"] == "timestamp_ntz" and dict(back.dtypes)["event_id"] == "bigint"
    assert sorted(r["event_time"] for r in back.collect() if r["event_time"]) == [stamp]
    assert back.columns == [f.name for f in SOURCE_SCHEMAS["mailing_events"].fields]
