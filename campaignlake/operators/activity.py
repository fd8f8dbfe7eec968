"""Per-client activity measures over transactions, holdings, app events and offers.

Skew: one holding may carry a large share of all transactions and one client a
large share of app events. Every measure is therefore aggregated first at the
finest key (holding for transactions, client for events) with partial
(map-side) aggregation, and only the one-row-per-key result is joined onward.
Repeated rows (same ``transaction_id`` / ``app_event_id``) are exact copies,
so they are removed after projecting only what a measure needs: a
``distinct`` over the id and fixed-width measure columns, which Spark plans
as a key-only hash aggregate (no sort), shuffled on a uniformly distributed
id.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.functions import days_ago

SUCCESS = "successful"


def unique_transactions(transactions: DataFrame, since: Column | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Transactions with repeated ``transaction_id`` rows counted once.

    ``since`` (a timestamp column expression) filters before the
    de-duplication so the cut reaches the Parquet scan and less data is
    shuffled; ``columns`` (``transaction_id`` is added) projects first.
    """
    df = transactions if since is None else transactions.where(F.col("transaction_date") >= since)
    cols = ["transaction_id", *[c for c in (columns or df.columns) if c != "transaction_id"]]
    return df.select(*cols).distinct()


def unique_app_events(clicks: DataFrame, since: Column | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """App events with repeated ``app_event_id`` rows counted once (see ``unique_transactions``)."""
    df = clicks if since is None else clicks.where(F.col("event_time") >= since)
    cols = ["app_event_id", *[c for c in (columns or df.columns) if c != "app_event_id"]]
    return df.select(*cols).distinct()


_COMBINE = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_ROLLUP = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


ROLLUP = "holding_day_activity"


def holding_day_activity(transactions: DataFrame, since: Column | None = None) -> DataFrame:
    """De-duplicated transactions rolled up per holding, day, status, type and category.

    Columns: client_product_id, transaction_date (midnight of the day, so
    day-window filters apply unchanged), status, transaction_type,
    merchant_category, amount (sum), amount_n (non-null amounts) and n (rows).
    Every windowed measure of the marts is day-granular, so they can be
    computed from this table instead of the raw transactions; a batch writes
    it once and every mart reads it.
    """
    keys = ["client_product_id", "status", "transaction_type", "merchant_category"]
    tx = unique_transactions(transactions, since, columns=[*keys, "transaction_date", "amount"])
    return tx.groupBy(*keys, F.to_date("transaction_date").cast("timestamp_ntz").alias("transaction_date")).agg(
        F.sum("amount").alias("amount"), F.count("amount").alias("amount_n"), F.count(F.lit(1)).alias("n")
    )


def client_transaction_measures(
    tables: Mapping[str, DataFrame],
    measures: Mapping[str, tuple[str, Column]],
    since: Column | None = None,
) -> DataFrame:
    """Aggregate transactions per client through their holdings.

    ``measures`` maps an output name to ``(kind, expr)`` with kind ``sum``,
    ``count`` (non-null values), ``max`` or ``min``; ``expr`` may use
    transaction_date, status, transaction_type, merchant_category and amount.
    Step one aggregates per ``client_product_id``; step two joins the
    one-row-per-holding result to the holdings and rolls it up per
    ``client_id``. Transactions of unknown holdings drop out. When ``tables``
    holds a ``holding_day_activity`` rollup it is used instead of the raw
    transactions. Returns ``client_id`` plus the measure columns.
    """
    if ROLLUP in tables:
        df = tables[ROLLUP] if since is None else tables[ROLLUP].where(F.col("transaction_date") >= since)
        roll = {"sum": lambda e: F.sum(e), "count": lambda e: F.sum(F.when(e.isNotNull(), F.col("n"))), "max": F.max, "min": F.min}
        per_holding = df.groupBy("client_product_id").agg(*[roll[kind](expr).alias(name) for name, (kind, expr) in measures.items()])
    else:
        df = tables["account_transactions"]
        df = df if since is None else df.where(F.col("transaction_date") >= since)
        rows = df.select("transaction_id", "client_product_id", *[expr.alias(name) for name, (_, expr) in measures.items()])
        # Transactions that no measure counts, such as unsuccessful ones, stay out of the shuffle.
        rows = rows.where(functools.reduce(operator.or_, [F.col(name).isNotNull() for name in measures]))
        if any(kind in ("sum", "count") for kind, _ in measures.values()):
            # Measures are evaluated per row before de-duplication (copies are identical),
            # so the distinct runs over fixed-width columns only; max and min need none.
            rows = rows.distinct()
        per_holding = rows.groupBy("client_product_id").agg(
            *[_COMBINE[kind](F.col(name)).alias(name) for name, (kind, _) in measures.items()]
        )
    owners = tables["client_products"].select("client_product_id", "client_id").where(F.col("client_id").isNotNull())
    return (
        per_holding.join(owners, "client_product_id")
        .groupBy("client_id")
        .agg(*[_ROLLUP[kind](F.col(name)).alias(name) for name, (kind, _) in measures.items()])
    )


def turnover_measures(as_of: dt.date, windows: Mapping[str, int]) -> dict[str, tuple[str, Column]]:
    """``sum`` measures of successful amounts for each ``name -> days`` window."""
    ok = F.col("status") == SUCCESS
    return {
        name: ("sum", F.when(ok & (F.col("transaction_date") >= days_ago(as_of, days)), F.col("amount")))
        for name, days in windows.items()
    }


APP_ROLLUP = "client_day_screen_activity"


def client_day_screen_activity(clicks: DataFrame, since: Column | None = None) -> DataFrame:
    """De-duplicated app events counted per client, screen and day.

    Columns: client_id, screen_name, event_time (midnight of the day, so
    day-window filters apply unchanged) and n (events). Written once per
    batch, it replaces the raw clickstream for every day-granular app measure.
    """
    ev = unique_app_events(clicks, since, columns=["client_id", "screen_name", "event_time"])
    return ev.groupBy("client_id", "screen_name", F.to_date("event_time").cast("timestamp_ntz").alias("event_time")).agg(
        F.count(F.lit(1)).alias("n")
    )


def app_events_source(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, bool]:
    """The app-event input of a mart: the batch's rollup when present, else the raw clickstream."""
    if APP_ROLLUP in tables:
        return tables[APP_ROLLUP], True
    return tables["app_clickstream"], False


def client_app_counts(tables: Mapping[str, DataFrame], counts: Mapping[str, Column], since: Column | None = None) -> DataFrame:
    """Per ``client_id``, the number of unique events matching each condition (on screen_name / event_time)."""
    src, rolled = app_events_source(tables)
    df = src if since is None else src.where(F.col("event_time") >= since)
    if rolled:
        return df.groupBy("client_id").agg(*[F.sum(F.when(cond, F.col("n")).otherwise(0)).alias(name) for name, cond in counts.items()])
    ev = df.select("app_event_id", "client_id", *[F.coalesce(cond, F.lit(False)).alias(name) for name, cond in counts.items()]).distinct()
    return ev.groupBy("client_id").agg(*[F.count_if(F.col(name)).alias(name) for name in counts])


def holding_summary(holdings: DataFrame) -> DataFrame:
    """Per client: ``active_products_count`` and ``avg_balance`` of active holdings (null balance as 0)."""
    active = F.col("status") == "active"
    return holdings.groupBy("client_id").agg(
        F.count_if(active).alias("active_products_count"),
        F.avg(F.when(active, F.coalesce(F.col("balance"), F.lit(0.0)))).alias("avg_balance"),
    )


def offer_responses(client_offers: DataFrame) -> DataFrame:
    """Per client, all-time ``accepted_offers_count`` and ``rejected_offers_count``."""
    return client_offers.groupBy("client_id").agg(
        F.count_if(F.col("offer_status") == "accepted").alias("accepted_offers_count"),
        F.count_if(F.col("offer_status") == "rejected").alias("rejected_offers_count"),
    )


def zero_fill(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Replace nulls in ``columns`` (name -> Spark type) by zero of that type."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(t)) for c, t in columns.items()})


def client_activity_features(
    tables: Mapping[str, DataFrame], as_of: dt.date, clients: DataFrame | None = None
) -> DataFrame:
    """One row of shared activity measures per ``bank_clients`` client.

    Columns: client_id, turnover_90d, turnover_180d, active_products_count,
    avg_balance, app_events_30d, app_events_90d, accepted_offers_count,
    rejected_offers_count. Every missing value is 0. When ``tables`` already
    holds a ``client_activity_features`` table (written earlier in the same
    batch for the same ``as_of``), that table is used instead of recomputing.
``clients`` (default: every ``bank_clients`` row) is the population; its
    other columns are carried through, so a mart can start from its own
    client filter without joining the features back.
    """
    if "client_activity_features" in tables:
        stored = tables["client_activity_features"]
        return stored if clients is None else clients.join(stored, "client_id", "left")
    extra: list[str] = []
    if clients is None:
        clients = tables["bank_clients"].select("client_id")
    else:
        extra = [c for c in clients.columns if c != "client_id"]
    turnover = client_transaction_measures(
        tables,
        turnover_measures(as_of, {"turnover_90d": 90, "turnover_180d": 180}),
        since=days_ago(as_of, 180),
    )
    app = client_app_counts(
        tables,
        {
            "app_events_30d": F.col("event_time") >= days_ago(as_of, 30),
            "app_events_90d": F.lit(True),
        },
        since=days_ago(as_of, 90),
    )
    out = (
        clients.join(turnover, "client_id", "left")
        .join(holding_summary(tables["client_products"]), "client_id", "left")
        .join(app, "client_id", "left")
        .join(offer_responses(tables["client_offers"]), "client_id", "left")
    )
    out = zero_fill(
        out,
        {
            "turnover_90d": "double",
            "turnover_180d": "double",
            "active_products_count": "bigint",
            "avg_balance": "double",
            "app_events_30d": "bigint",
            "app_events_90d": "bigint",
            "accepted_offers_count": "bigint",
            "rejected_offers_count": "bigint",
        },
    )
    return out.select(
        "client_id",
        *extra,
        "turnover_90d",
        "turnover_180d",
        "active_products_count",
        "avg_balance",
        "app_events_30d",
        "app_events_90d",
        "accepted_offers_count",
        "rejected_offers_count",
    )
