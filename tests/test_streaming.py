"""Streams give the batch result whatever the batch split, and survive a restart."""

import os

import pyarrow.parquet as pq

from campaignlake.plans import campaigns, operations
from campaignlake.sources import Tables
from campaignlake.sources.tables import read_table
from campaignlake.streaming import jobs
from tests.compare import rows_match


def split_copy(src_root, table, folder, parts, only=None, prefix=None):
    """Copy a table as a folder of ``parts`` files, rows in reverse order so late rows come first.

    ``only`` writes just that part, named with ``prefix`` instead of the table name.
    """
    folder = os.path.join(folder, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    t = pq.read_table(os.path.join(src_root, f"{table}.parquet"))
    t = t.take(list(range(t.num_rows - 1, -1, -1)))
    step = -(-t.num_rows // parts)
    for i in range(parts):
        if only is None or i == only:
            pq.write_table(t.slice(i * step, step), os.path.join(folder, f"{prefix or table}_{i:03d}.parquet"))


def test_funnel_stream_matches_dashboard_across_batches_and_restart(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    events = os.path.join(scratch, "in")
    split_copy(root, "mailing_events", events, 4)
    out, ck = os.path.join(scratch, "result"), os.path.join(scratch, "ck")
    co, ca = read_table(spark, root, "client_offers"), read_table(spark, root, "campaigns")
    first = jobs.campaign_funnel_stream(jobs.file_stream(spark, events, "mailing_events", max_files=1), co, ca, out, ck)
    jobs.run_to_completion(first)
    # A second copy of one file arrives after a restart: repeated events change nothing.
    split_copy(root, "mailing_events", events, 4, only=2, prefix="mailing_events_again")
    second = jobs.campaign_funnel_stream(jobs.file_stream(spark, events, "mailing_events", max_files=1), co, ca, out, ck)
    jobs.run_to_completion(second)
    got = jobs.latest_result(spark, out)
    ok, diff = rows_match(got.collect(), campaigns.campaign_performance_dashboard(Tables(spark, root)).collect(), got.columns)
    assert ok, diff


def test_metrics_log_stream_upserts_across_a_restart(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    folder = os.path.join(scratch, "in")
    split_copy(root, "etl_task_metrics", folder, 3, only=0)
    split_copy(root, "etl_task_metrics", folder, 3, only=1)
    out, ck = f"{scratch}/r", f"{scratch}/ck"
    jobs.run_to_completion(jobs.metrics_log_stream(jobs.file_stream(spark, folder, "etl_task_metrics", max_files=1), out, ck))
    # After a stop, the last part arrives together with a repeated copy of an earlier one.
    split_copy(root, "etl_task_metrics", folder, 3, only=2)
    split_copy(root, "etl_task_metrics", folder, 3, only=0, prefix="etl_task_metrics_again")
    jobs.run_to_completion(jobs.metrics_log_stream(jobs.file_stream(spark, folder, "etl_task_metrics", max_files=1), out, ck))
    got = jobs.latest_result(spark, out)
    ok, diff = rows_match(got.collect(), operations.latest_task_metrics(Tables(spark, root)).collect(), got.columns)
    assert ok, diff


def test_screen_views_and_turnover_streams_count_repeats_once(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    folder = os.path.join(scratch, "in")
    split_copy(root, "app_clickstream", folder, 3)
    split_copy(root, "account_transactions", folder, 3)
    q = jobs.app_screen_views_stream(jobs.file_stream(spark, folder, "app_clickstream", max_files=1), f"{scratch}/v", f"{scratch}/ck1")
    jobs.run_to_completion(q)
    views = {(r["client_id"], r["screen_name"]): r["views"] for r in jobs.latest_result(spark, f"{scratch}/v").collect()}
    clicks = read_table(spark, root, "app_clickstream").dropDuplicates(["app_event_id"])
    expected = {(r["client_id"], r["screen_name"]): r["count"] for r in clicks.groupBy("client_id", "screen_name").count().collect()}
    assert views == expected
    q = jobs.client_turnover_stream(
        jobs.file_stream(spark, folder, "account_transactions", max_files=1), read_table(spark, root, "client_products"), f"{scratch}/t", f"{scratch}/ck2"
    )
    jobs.run_to_completion(q)
    got = {r["client_id"]: r["transactions"] for r in jobs.latest_result(spark, f"{scratch}/t").collect()}
    tx = read_table(spark, root, "account_transactions").where("status = 'successful'").dropDuplicates(["transaction_id"])
    owners = read_table(spark, root, "client_products").select("client_product_id", "client_id").where("client_id is not null")
    expected = {r["client_id"]: r["count"] for r in tx.join(owners, "client_product_id").groupBy("client_id").count().collect()}
    assert got == expected


def test_windowed_daily_counts_emit_closed_days(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    q = jobs.daily_app_activity_windowed(jobs.file_stream(spark, root, "app_clickstream"), f"{scratch}/w", f"{scratch}/ck")
    jobs.run_to_completion(q)
    got = spark.read.parquet(f"{scratch}/w")
    assert got.count() > 0
    assert got.where("events < 1").count() == 0


def test_stream_reads_a_table_of_part_files(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    rows = spark.read.parquet(f"{root}/mailing_events.parquet")
    rows.repartition(3).write.parquet(f"{scratch}/mailing_events.parquet")
    for i, folder in enumerate((root, scratch)):
        stream = jobs.file_stream(spark, folder, "mailing_events").writeStream.format("parquet").trigger(availableNow=True)
        stream.option("checkpointLocation", f"{scratch}/ck{i}").start(f"{scratch}/out{i}").awaitTermination()
        assert spark.read.parquet(f"{scratch}/out{i}").count() == rows.count()


def test_a_stream_reads_the_named_table_only(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    split_copy(root, "app_clickstream", scratch, 2)
    for neighbour in ("app_clickstream_archive.parquet", "app_clickstream2.parquet"):
        pq.write_table(pq.read_table(os.path.join(root, "app_clickstream.parquet")), os.path.join(scratch, neighbour))
    rows = jobs.file_stream(spark, scratch, "app_clickstream")
    query = rows.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start(f"{scratch}/read")
    jobs.run_to_completion(query)
    assert spark.read.parquet(f"{scratch}/read").count() == read_table(spark, root, "app_clickstream").count()
