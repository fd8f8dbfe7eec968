"""The idle forecast against what clients did afterwards, and its use of past data only."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from campaignlake.plans.idle import FORECAST_FROM as AS_OF
from campaignlake.plans.idle import client_idle_forecast, idle_features
from campaignlake.sources import Tables
from campaignlake.sources.schemas import SOURCE_SCHEMAS

END = AS_OF + dt.timedelta(days=60)


def ranking_quality(scores, idle):
    """Share of (idle, other) pairs in which the idle client has the higher score; ties count half."""
    yes, no = [scores[c] for c in scores if c in idle], [scores[c] for c in scores if c not in idle]
    return sum((a > b) + 0.5 * (a == b) for a in yes for b in no) / (len(yes) * len(no))


def events(tables):
    tx = tables["account_transactions"].join(tables["client_products"].select("client_product_id", "client_id"), "client_product_id")
    return tx.select("client_id", F.col("transaction_date").alias("t")).union(tables["app_clickstream"].select("client_id", "event_time"))


def test_ranks_as_well_as_event_counts(spark, data_root):
    tables = Tables(spark, os.path.join(data_root, "sf0.01"))
    scores = {r.client_id: r.idle_probability for r in client_idle_forecast(tables, as_of=AS_OF).collect()}
    active = {r.client_id for r in tables["bank_clients"].where("is_active").select("client_id").collect()}
    assert set(scores) == active
    assert all(0 <= p <= 1 for p in scores.values())
    seen = events(tables).groupBy("client_id").agg(
        F.count_if(F.col("t") < F.lit(AS_OF)).alias("before"),
        F.count_if((F.col("t") >= F.lit(AS_OF)) & (F.col("t") < F.lit(END))).alias("after"),
    )
    counts = {r.client_id: r for r in seen.collect()}
    idle = {c for c in active if c not in counts or counts[c].after == 0}
    plain = {c: -(counts[c].before if c in counts else 0) for c in active}
    assert ranking_quality(scores, idle) >= ranking_quality(plain, idle) - 0.05


def test_later_events_change_nothing(spark, data_root):
    tables = Tables(spark, os.path.join(data_root, "sf0.001"))
    known = tables
    for name, time in (("account_transactions", "transaction_date"), ("app_clickstream", "event_time")):
        known = known.with_table(name, tables[name].where(F.col(time) < F.lit(AS_OF)))
    full, cut = ({r.client_id: r.idle_probability for r in client_idle_forecast(t, as_of=AS_OF).collect()} for t in (tables, known))
    assert full.keys() == cut.keys()
    assert all(full[c] == pytest.approx(cut[c], abs=1e-9) for c in full)


def made_up(spark, clients, holdings=(), transactions=(), clicks=()):
    """Tables of made-up rows; columns that aren't named are null."""

    def table(name, columns, rows):
        schema = SOURCE_SCHEMAS[name]
        return spark.createDataFrame([tuple(dict(zip(columns, r)).get(f.name) for f in schema) for r in rows], schema)

    return {
        "bank_clients": table("bank_clients", ("client_id", "is_active", "registration_date"), clients),
        "client_products": table("client_products", ("client_product_id", "client_id"), holdings),
        "account_transactions": table("account_transactions", ("transaction_id", "client_product_id", "transaction_date"), transactions),
        "app_clickstream": table("app_clickstream", ("app_event_id", "client_id", "event_time"), clicks),
    }


def test_days_are_counted_at_each_cutoff(spark):
    def ago(days):
        return dt.datetime.combine(AS_OF - dt.timedelta(days=days), dt.time(23, 59))

    tables = made_up(
        spark,
        [(1, True, None), (1, True, None), (2, True, AS_OF - dt.timedelta(days=70)), (3, False, None), (4, None, None)],
        holdings=[(10, 1), (11, 1), (12, None)],
        # The same day on two holdings and a repeated row count once; the day of as_of doesn't count.
        transactions=[(1, 10, ago(1)), (1, 10, ago(1)), (2, 11, ago(1)), (3, 10, ago(61)), (4, 12, ago(5)), (5, 10, ago(0)), (6, 10, None)],
        clicks=[(1, 1, ago(60)), (2, None, ago(2))],
    )
    got = {(r.client_id, (AS_OF - r.cutoff).days): r for r in idle_features(tables, as_of=AS_OF, periods=2).collect()}
    assert set(got) == {(1, 0), (1, 60), (1, 120), (2, 0), (2, 60)}
    assert (got[1, 0].days_30, got[1, 0].days_90, got[1, 0].days_since, got[1, 0].label) == (1, 3, 1, None)
    assert (got[1, 60].days_30, got[1, 60].days_since, got[1, 60].label) == (1, 1, 0)
    assert (got[1, 120].days_730, got[1, 120].days_since, got[1, 120].label) == (0, 730, 0)
    assert (got[2, 60].days_730, got[2, 60].label) == (0, 1)


def test_without_history(spark):
    tables = made_up(spark, [(1, True, None), (2, True, None)])
    scores = {r.client_id: r.idle_probability for r in client_idle_forecast(tables, as_of=AS_OF).collect()}
    assert set(scores) == {1, 2} and scores[1] == scores[2] > 0.9
    assert client_idle_forecast(made_up(spark, []), as_of=AS_OF).count() == 0
