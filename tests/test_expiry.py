"""Expiry marks laid over stored assignments."""

import os

from pyspark.sql import functions as F

from campaignlake.plans.expiry import current_assignments, expire_assignments, offer_status_expiry_merge
from tests.tables import AS_OF, day, make

ROWS = [
    {"client_offer_id": 1, "offer_status": "sent", "valid_until": day(-1), "score": 0.5},
    {"client_offer_id": 2, "offer_status": "sent", "valid_until": day(0)},
    {"client_offer_id": 3, "offer_status": "accepted", "valid_until": day(-9)},
    {"client_offer_id": 4, "offer_status": None, "valid_until": day(-9)},
    {"client_offer_id": 5, "offer_status": "opened", "valid_until": None},
    # A repeated row, two rows that share an id, and one without an id.
    {"client_offer_id": 1, "offer_status": "sent", "valid_until": day(-1), "score": 0.5},
    {"client_offer_id": 6, "offer_status": "sent", "valid_until": day(-2)},
    {"client_offer_id": 6, "offer_status": "sent", "valid_until": day(30)},
    {"client_offer_id": None, "offer_status": "prepared", "valid_until": day(-3)},
]


def files(folder):
    """Data files and when they were written; Spark renews its success markers with every write."""
    paths = [os.path.join(d, n) for d, _, names in os.walk(folder) for n in names if "_SUCCESS" not in n]
    return {p: os.stat(p).st_mtime_ns for p in paths}


def result(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_runs_add_only_what_newly_expired(spark, scratch):
    make(spark, "client_offers", ROWS).write.parquet(f"{scratch}/client_offers")
    stored, marks = spark.read.parquet(f"{scratch}/client_offers"), f"{scratch}/expired"
    before = files(f"{scratch}/client_offers")
    first = result(offer_status_expiry_merge({"client_offers": stored}, marks, as_of=AS_OF))
    assert first == sorted(
        [(1, "expired", True)] * 2
        + [(2, "sent", False), (3, "accepted", False), (4, None, False), (5, "opened", False)]
        + [(6, "expired", True), (6, "sent", False), (None, "expired", True)],
        key=repr,
    )
    kept = files(marks)
    assert expire_assignments(stored, marks, as_of=AS_OF) == 0
    assert result(offer_status_expiry_merge({"client_offers": stored}, marks, as_of=AS_OF)) == first
    # A day later only one more has ended, and earlier marks are neither changed nor repeated.
    later = offer_status_expiry_merge({"client_offers": stored}, marks, as_of=day(1))
    assert result(later.where("expired_now")) == [(2, "expired", True)]
    assert later.where("offer_status = 'expired'").count() == 5
    assert kept.items() <= files(marks).items() and files(f"{scratch}/client_offers") == before
    assert current_assignments(stored, marks).where(F.col("score") == 0.5).count() == 2


def test_a_stopped_run_changes_nothing(spark, scratch, monkeypatch):
    rows = make(spark, "client_offers", ROWS)

    def stop(*_):
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patched:
        patched.setattr("campaignlake.plans.expiry.publish", stop)
        try:
            expire_assignments(rows, scratch, as_of=AS_OF)
        except RuntimeError:
            pass
    assert current_assignments(rows, scratch).where("expired_on IS NOT NULL").count() == 0
    assert expire_assignments(rows, scratch, as_of=AS_OF) == 3
