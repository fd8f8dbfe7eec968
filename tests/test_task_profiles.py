"""Loads and speedups of logged tasks against values worked out by hand."""

import pytest

from campaignlake.plans import operations
from tests.tables import bank


@pytest.fixture(scope="module")
def tables(spark):
    log = [
        {"metric_id": i, "dag_run_id": "r", "task_id": task, "total_execution_time_sec": seconds, "status": "success"}
        for i, (task, seconds) in enumerate([("q01_a", 50.0), ("q02_b", 100.0), ("q03_c", 20.0)])
    ]
    # q03_c has no profile, q02_b an impossible parallel share and no known volume.
    profiles = [
        {"task_id": "q01_a", "data_volume": 10.0, "transformation_complexity": 20.0, "sequential_time_sec": 200.0, "parallelizable_fraction": 0.5},
        {"task_id": "q02_b", "transformation_complexity": 10.0, "parallelizable_fraction": 1.5},
    ]
    return bank(spark, etl_task_metrics=log, task_profiles=profiles)


def test_loads(tables):
    got = {r["task_id"]: r for r in operations.task_load_scores(tables).collect()}
    loads = {"q01_a": 0.4 * 10 + 0.3 * 20 + 0.3 * 50, "q02_b": 0.3 * 10 + 0.3 * 100, "q03_c": 0.3 * 20}
    assert {t: r["task_load"] for t, r in got.items()} == pytest.approx(loads)
    assert got["q01_a"]["load_balance_coeff"] == pytest.approx(33 / (64 / 3))


def test_speedups(tables):
    got = {r["task_id"]: r for r in operations.task_scaling_metrics(tables).collect()}
    assert {t: r["speedup"] for t, r in got.items()} == pytest.approx({"q01_a": 4.0, "q02_b": 1.0, "q03_c": 1.0})
    for r in got.values():
        assert r["efficiency"] == pytest.approx(r["speedup"] / r["parallelism"])
    p = got["q01_a"]["parallelism"]
    assert got["q01_a"]["amdahl_speedup"] == pytest.approx(1 / (0.5 + 0.5 / p))
    assert got["q02_b"]["amdahl_speedup"] == pytest.approx(got["q02_b"]["parallelism"])
    assert got["q03_c"]["amdahl_speedup"] == pytest.approx(1.0)


def test_a_run_adds_up_its_tasks(tables):
    run = operations.run_summary(tables).collect()[0]
    assert (run["tasks"], run["sequential_time_sec"], run["parallel_time_sec"]) == (3, pytest.approx(320), pytest.approx(170))
    assert run["speedup"] == pytest.approx(320 / 170)
