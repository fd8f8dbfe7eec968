"""End-to-end jobs: outputs written, gates enforced, logs appended."""

import os

import pytest
from pyspark.sql import functions as F

from campaignlake import AS_OF
from campaignlake.operators.quality import QualityGateError
from campaignlake.plans import operations, pipelines, quality
from campaignlake.sources import Tables


def test_daily_run_writes_every_mart_and_logs_tasks(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    out = pipelines.daily_marketing_run(spark, root, scratch, as_of=AS_OF)
    marts = {r["mart"]: r["rows"] for r in out.collect()}
    assert len(marts) == 18
    for name, n in marts.items():
        assert spark.read.parquet(os.path.join(scratch, "marts", name)).count() == n
    log = spark.read.json(os.path.join(scratch, "run_log"))
    assert log.where(F.col("status") == "success").count() == 18
    again = {r["mart"]: r["rows"] for r in pipelines.daily_marketing_run(spark, root, scratch, as_of=AS_OF).collect()}
    assert again == marts


def test_gate_stops_on_planted_fault(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    empty = t.with_table("bank_clients", t["bank_clients"].where(F.lit(False)))
    report = {r["check"]: r["passed"] for r in quality.audience_quality_report(empty, as_of=AS_OF).collect()}
    assert not report["q06_row_count_positive"] and not report["q01_row_count_positive"]
    with pytest.raises(QualityGateError):
        quality.audience_quality_gate(empty, as_of=AS_OF)
    assert quality.metrics_quality_gate(t).count() == 6


def test_flat_report_run_reads_back_and_logs(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    out = {r["report"]: r["rows"] for r in pipelines.flat_report_run(spark, root, scratch).collect()}
    assert set(out) == {"flat_mailing_base", "offers_by_channel", "offers_by_product", "clients_by_segment", "offer_conversion", "delivery_errors"}
    assert out["offer_conversion"] == 1
    runs = spark.read.json(os.path.join(scratch, "run_log")).collect()
    assert [r["status"] for r in runs] == ["success"]


def test_failed_flat_run_still_logs(spark, scratch):
    with pytest.raises(Exception):
        pipelines.flat_report_run(spark, os.path.join(scratch, "missing"), scratch)
    runs = spark.read.json(os.path.join(scratch, "run_log")).collect()
    assert [r["status"] for r in runs] == ["failed"]


def test_metrics_sync_and_log_by_day(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    summary = pipelines.metrics_log_sync(spark, root, scratch).collect()[0]
    assert summary["rows"] == spark.read.parquet(os.path.join(scratch, "etl_execution_metrics")).count()
    assert summary["sample_run_ids"] == sorted(summary["sample_run_ids"])
    once = {r["day"]: r["records"] for r in pipelines.metrics_log_by_day(spark, root, os.path.join(scratch, "d")).collect()}
    twice = {r["day"]: r["records"] for r in pipelines.metrics_log_by_day(spark, root, os.path.join(scratch, "d")).collect()}
    assert twice == {k: 2 * v for k, v in once.items()}
    assert sum(once.values()) == spark.read.parquet(os.path.join(root, "etl_task_metrics.parquet")).count()


def test_metrics_sync_fails_without_records(spark, data_root, scratch):
    root = os.path.join(scratch, "empty")
    os.makedirs(root)
    spark.read.parquet(os.path.join(data_root, "sf0.001", "etl_task_metrics.parquet")).where(F.lit(False)).write.parquet(
        os.path.join(root, "etl_task_metrics.parquet")
    )
    with pytest.raises(ValueError):
        pipelines.metrics_log_sync(spark, root, os.path.join(scratch, "out"))


def test_daily_mailing_run(spark, data_root, scratch):
    out = {r["mart"]: r["rows"] for r in pipelines.daily_mailing_run(spark, os.path.join(data_root, "sf0.01"), scratch).collect()}
    assert set(out) == {"mailing_base", "mailing_schedule_optimization", "campaign_readiness_check"}
    assert out["mailing_base"] == out["mailing_schedule_optimization"] > 0


def test_run_reports_round_trip_as_nested_json(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.01")
    back = pipelines.write_run_reports(spark, root, os.path.join(scratch, "reports"))
    expected = operations.run_report(Tables(spark, root))
    assert back.schema.simpleString() == expected.schema.simpleString()
    assert sorted(r["dag_run_id"] for r in back.collect()) == sorted(r["dag_run_id"] for r in expected.collect())
    row = back.collect()[0]
    assert len(row["task_order"]) == len(row["tasks"]) and row["levels"][0]
