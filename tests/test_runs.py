"""Single marts, the run-log import and audience membership."""

import json
import os

import pytest

from campaignlake import jobs
from campaignlake.plans import runs
from campaignlake.sources.versions import current_table
from tests.compare import data_dir


def test_a_mart_is_replaced_and_a_failed_run_leaves_it(spark, scratch, monkeypatch):
    root, name = data_dir("odd"), "latest_mart"
    monkeypatch.setitem(runs.MARTS, name, lambda tables: tables["offers"].limit(3))
    assert [tuple(r)[:3] for r in runs.mart_job_run(spark, root, scratch, mart=name).collect()] == [(name, "success", 3)]
    monkeypatch.setitem(runs.MARTS, name, lambda tables: tables["offers"].selectExpr("raise_error('planted')"))
    with pytest.raises(Exception, match="planted"):
        runs.mart_job_run(spark, root, scratch, mart=name)
    assert current_table(spark, f"{scratch}/marts/{name}").count() == spark.table(name).count() == 3
    monkeypatch.setitem(runs.MARTS, name, lambda tables: current_table(spark, f"{scratch}/marts/{name}").limit(2))
    done = runs.mart_job_run(spark, root, scratch, mart=name).first()
    assert done.rows_written == 2 and done.total_execution_time_sec > 0
    assert spark.table(name).count() == 2
    log = spark.read.json(f"{scratch}/run_log")
    assert sorted(r.status for r in log.collect()) == ["failed", "success", "success"]
    with pytest.raises(ValueError, match="unknown mart"):
        runs.mart_job_run(spark, root, f"{scratch}/none", mart="no_such_mart")
    assert not os.path.exists(f"{scratch}/none")


def write_log(folder, name, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write("\n".join(x if isinstance(x, str) else json.dumps(x) for x in lines))


def test_the_run_log_is_imported_from_its_files(spark, scratch):
    """The log lines are made up here, broken ones included."""
    logs, out = f"{scratch}/logs", f"{scratch}/out"

    def line(run, task, metric, **rest):
        return {"dag_run_id": run, "task_id": task, "metric_id": metric, "source_file": "x", "line_no": 1, **rest}

    write_log(f"{logs}/z", "a.jsonl", line("r1", "q01", 1), "", line("r1", "q01", "7", load_time_sec="2.5"), '{"dag_run_id": "r1", "ta')
    write_log(f"{logs}/a", "b.jsonl", line("r2", "q01", 3, load_time_sec="much"), " ")
    write_log(logs, "c.jsonl", "{broken", "")

    def imported(**only):
        return {(r.dag_run_id, r.task_id, r.metric_id, r.load_time_sec) for r in runs.run_log_import(spark, logs, out, **only).collect()}

    first, second = ("r1", "q01", 7, 2.5), ("r2", "q01", 3, 0.0)
    assert imported() == {first, second}
    assert imported(limit_files=2) == {second}
    with pytest.raises(ValueError, match="no task-run records"):
        imported(limit_files=1)
    assert imported(dag_run_id="r1") == {first}
    with pytest.raises(ValueError, match="no task-run records"):
        imported(dag_run_id="r3")
    assert current_table(spark, f"{out}/etl_execution_metrics").count() == 1


def test_membership_is_that_of_the_single_audiences(spark):
    root = data_dir("sf0.01")
    want = {}
    for name, mart in runs.AUDIENCES.items():
        for r in getattr(jobs, mart.__name__)(spark, root).select("client_id").distinct().collect():
            want.setdefault(r.client_id, []).append(name)
    got = {r.client_id: (r.audiences, r.audience_count) for r in jobs.client_audience_membership(spark, root).collect()}
    assert want and got == {i: (sorted(names), len(names)) for i, names in want.items()}
    assert all(spark.catalog.tableExists(mart.__name__) for mart in runs.AUDIENCES.values())
