"""Host readings: per-minute means, the lookback window and the interval join."""

import datetime as dt

import pytest

from campaignlake.plans import operations

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def at(minutes, seconds=0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


@pytest.fixture()
def samples(spark):
    rows = [
        ("h1", at(0, 10), 50.0, 100.0, 1.0, 2.0),
        ("h1", at(0, 40), 70.0, 100.0, 1.0, 2.0),
        ("h1", at(2, 5), 150.0, 100.0, 0.0, 0.0),
        ("h1", at(20), 10.0, 100.0, 1.0, 4.0),
        ("h2", at(3), 30.0, 100.0, 3.0, 4.0),
    ]
    return spark.createDataFrame(rows, "host_id string, ts timestamp_ntz, cpu_used double, cpu_total double, ram_used double, ram_total double")


def test_latest_minute_within_lookback(samples):
    got = {r["host_id"]: (r["minute"], r["cpu_utilization"], r["ram_utilization"]) for r in operations.latest_minute_utilization(samples).collect()}
    assert got == {"h1": (at(20), 0.1, 0.25), "h2": (at(3), 0.3, 0.75)}


def test_interval_means_of_minute_means(spark, samples):
    intervals = spark.createDataFrame(
        [("r", "a", "h1", at(0), at(2, 30)), ("r", "b", "h1", at(5), at(6)), ("r", "c", "h1", at(1), at(1))],
        "dag_run_id string, task_id string, host_id string, started_at timestamp_ntz, finished_at timestamp_ntz",
    )
    got = {r["task_id"]: (r["cpu_utilization"], r["ram_utilization"]) for r in operations.interval_utilization(intervals, samples).collect()}
    # Task a: minute 0 mean cpu 0.6, ram 0.5; minute 2 cpu clamped to 1.0, ram 0 (total 0); mean of minute means.
    assert got["a"] == (pytest.approx(0.8), pytest.approx(0.25))
    assert got["b"] == (None, None) and got["c"] == (None, None)
