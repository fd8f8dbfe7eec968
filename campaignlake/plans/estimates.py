"""Sketch-based estimates: distinct reach, daily users, turnover quantiles and
heavy holdings.

Distinct counts use one HyperLogLog sketch per group, merged map-side, never a
set of ids (``operators.sketches``). Quantiles use the Greenwald-Khanna summary of
``percentile_approx``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.functions import days_ago
from campaignlake.operators.activity import client_transaction_measures, turnover_measures
from campaignlake.operators.sketches import distinct_estimate
from campaignlake.plans.audiences import newest_segment_name, segment_or_unclassified

QUANTILE_ACCURACY = 200_000


def campaign_reach_approx(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per campaign, estimated distinct clients with at least one delivered mailing."""
    delivered = tables["mailing_events"].where(F.col("event_type") == "delivered").select("client_offer_id")
    reached = tables["client_offers"].select("client_offer_id", "campaign_id", "client_id").join(delivered, "client_offer_id", "left_semi")
    return distinct_estimate(reached, ["campaign_id"], "client_id", out="approx_clients")


def daily_app_users_approx(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per UTC day with events, estimated distinct app users (known clients or not)."""
    ev = tables["app_clickstream"].where(F.col("event_time").isNotNull()).select(
        F.to_date("event_time").alias("day"), "client_id"
    )
    return distinct_estimate(ev, ["day"], "client_id", out="approx_users")


def turnover_quantiles_approx(
    tables: Mapping[str, DataFrame], *, as_of: dt.date, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per newest segment: clients and estimated median, p90 and p99 of 90-day turnover (0 if none)."""
    turnover = client_transaction_measures(
        tables,
        turnover_measures(as_of, {"turnover": 90}),
        since=days_ago(as_of, 90),
    )
    pop = (
        tables["bank_clients"]
        .select("client_id")
        .join(turnover, "client_id", "left")
        .join(newest_segment_name(tables), "client_id", "left")
        .select(segment_or_unclassified().alias("segment_name"), F.coalesce("turnover", F.lit(0.0)).alias("turnover"))
    )
    q = F.percentile_approx("turnover", [0.5, 0.9, 0.99], accuracy)
    return pop.groupBy("segment_name").agg(F.count(F.lit(1)).alias("clients"), q.alias("q")).select(
        "segment_name", "clients", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_holdings_approx(tables: Mapping[str, DataFrame], *, min_share_pct: float = 1.0) -> DataFrame:
    """Holdings carrying at least ``min_share_pct`` percent of all transactions.

    Copies of a transaction share its holding, so (holding, transaction_id)
    pairs are de-duplicated on a uniformly hashed pair key, counted per holding
    with map-side partial aggregation and divided by the total, which is a
    scalar subquery. Shares are exact; rows with a null holding count only in
    the total.
    """
    pairs = tables["account_transactions"].select("client_product_id", "transaction_id").distinct()
    per_holding = pairs.groupBy("client_product_id").agg(F.count(F.lit(1)).alias("n"))
    # Copies share their holding, so each transaction is one pair: the pair count is the total.
    total = pairs.agg(F.count(F.lit(1))).scalar()
    share = F.col("n") * 100.0 / total
    return (
        per_holding.where(F.col("client_product_id").isNotNull())
        .select("client_product_id", share.alias("share_pct"))
        .where(F.col("share_pct") >= min_share_pct)
    )
