"""Loading events by day: reloads, overlaps and a stop midway, on made-up rows."""

import glob
import os
import random

import pytest

from campaignlake.plans import archive
from tests.tables import bank, day, make, ts


def transactions(spark, ids):
    return make(spark, "account_transactions", [dict(transaction_id=i, client_product_id=i % 3, transaction_date=None if i % 11 == 0 else ts(-(i % 7)), amount=float(i)) for i in ids])


def files(scratch):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{scratch}/account_transactions/data/**/*.parquet", recursive=True)}


def test_every_event_is_stored_once_whatever_the_loads(spark, scratch, monkeypatch):
    name, ids = "account_transactions", list(range(200))
    random.Random(1).shuffle(ids)
    archive.load_events(transactions(spark, ids[:90] * 2), scratch, name)
    monkeypatch.setattr(archive, "publish", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError, match="stopped"):
        archive.load_events(transactions(spark, ids[50:]), scratch, name)
    monkeypatch.undo()
    assert archive.archived_events(spark, scratch, name).count() == 90
    archive.load_events(transactions(spark, ids[50:]), scratch, name)
    before = files(scratch)
    archive.load_events(transactions(spark, ids), scratch, name)
    archive.load_events(transactions(spark, [1007]), scratch, name)
    after, stored = files(scratch), archive.archived_events(spark, scratch, name)
    assert before.items() <= after.items() and len(after) == len(before) + 1
    want = transactions(spark, [*ids, 1007])
    assert sorted(map(str, stored.select(want.columns).collect())) == sorted(map(str, want.collect()))
    assert stored.where("not day <=> to_date(transaction_date)").count() == 0


def test_counts_per_day(spark, scratch):
    clicks = [dict(app_event_id=i, client_id=1, event_time=ts(-(i % 2), 23)) for i in (1, 2, 3, 3)]
    counts = archive.event_archive_load(bank(spark, app_clickstream=clicks, mailing_events=[dict(event_id=1, client_offer_id=1)]), scratch)
    want = {("app_clickstream", day(-1), 2), ("app_clickstream", day(0), 1), ("mailing_events", None, 1)}
    assert {tuple(r) for r in counts.collect()} == want
