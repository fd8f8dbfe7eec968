"""Target audiences of the product campaigns: credit, deposit, insurance,
premium upgrade and retention.

Each mart scores clients from shared activity measures and attaches offers.
The offer side is the fixed-size offer catalogue: per-type best offers are at
most one row per product type and single offers are scalar subqueries, so no
client-sized side is ever broadcast and no cross join is planned.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.operators.joins import bounded_broadcast
from campaignlake.functions import days_ago, tier
from campaignlake.operators.activity import (
    SUCCESS,
    app_events_source,
    client_app_counts,
    client_transaction_measures,
    holding_summary,
    turnover_measures,
    zero_fill,
)
from campaignlake.operators.latest import best_per_key, latest_contact, latest_segment
from campaignlake.operators.offers import active_offers_by_type, best_offer_per_type
from campaignlake.plans.base import active_clients

CREDIT_TYPES = ("credit_card", "cash_loan")
BORROWING_TYPES = ("credit_card", "mortgage", "cash_loan")
LIFESTYLE_CATEGORIES = ("travel", "pharmacy", "fuel")


def clients_holding(tables: Mapping[str, DataFrame], types) -> DataFrame:
    """Distinct ``client_id`` with an ``active`` holding of a product of one of ``types``."""
    prods = tables["products"].where(F.col("product_type").isin(list(types))).select("product_id")
    return (
        tables["client_products"]
        .where(F.col("status") == "active")
        .join(prods, "product_id", "left_semi")
        .select("client_id")
        .distinct()
    )


def newest_segment_name(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``client_id``, ``segment_name`` of each client's newest segment row."""
    return latest_segment(tables["client_segments"]).select("client_id", "segment_name")


def segment_or_unclassified() -> F.Column:
    return F.coalesce(F.col("segment_name"), F.lit("unclassified"))


def credit_campaign_target_audience(tables: Mapping[str, DataFrame], *, as_of: dt.date) -> DataFrame:
    """Active clients without an active credit product, one row per credit type with an active offer.

    Score = turnover points (90-day successful amount: 200000->3, 80000->2,
    else 1) + app points (90-day loans and cards screen events: 10->2, 3->1,
    else 0) + segment points (vip/premium 2, salary 1). Priority 1/2/3 from
    score 6/4/else. Channel from the newest contact: sms, email, else push.
    """
    clients = active_clients(tables, "person_code", "full_name").join(
        clients_holding(tables, CREDIT_TYPES), "client_id", "left_anti"
    )
    turnover = client_transaction_measures(
        tables,
        turnover_measures(as_of, {"turnover_90d": 90}),
        since=days_ago(as_of, 90),
    )
    app = client_app_counts(
        tables,
        {"credit_screen_events": F.col("screen_name").isin("loans_screen", "cards_screen")},
        since=days_ago(as_of, 90),
    )
    contact = latest_contact(tables["client_contacts"]).select("client_id", "phone", "email")
    best = bounded_broadcast(
        best_offer_per_type(tables["offers"], tables["products"], CREDIT_TYPES).select(
            "product_type", "offer_id", "offer_name"
        ),
        tables["offers"],
        tables["products"],
    )
    scored = (
        clients.join(turnover, "client_id", "left")
        .join(app, "client_id", "left")
        .join(newest_segment_name(tables), "client_id", "left")
        .join(contact, "client_id", "left")
    )
    score = (
        tier(F.coalesce(F.col("turnover_90d"), F.lit(0.0)), [(200000, 3), (80000, 2)], 1)
        + tier(F.coalesce(F.col("credit_screen_events"), F.lit(0)), [(10, 2), (3, 1)], 0)
        + F.when(F.col("segment_name").isin("vip", "premium"), 2).when(F.col("segment_name") == "salary", 1).otherwise(0)
    ).cast("int")
    scored = scored.withColumn("credit_score", score)
    paired = scored.withColumn("product_type", F.explode(F.array(*[F.lit(t) for t in CREDIT_TYPES]))).join(
        best, "product_type"
    )
    return paired.select(
        "client_id",
        "person_code",
        "full_name",
        "phone",
        "email",
        segment_or_unclassified().alias("segment_name"),
        "offer_id",
        "offer_name",
        F.when(F.col("phone").isNotNull(), "sms").when(F.col("email").isNotNull(), "email").otherwise("push").alias("channel"),
        F.col("credit_score"),
        tier(F.col("credit_score"), [(6, 1), (4, 2)], 3).alias("priority"),
    )


def deposit_campaign_target_audience(tables: Mapping[str, DataFrame], *, as_of: dt.date) -> DataFrame:
    """Active clients with mean active balance >= 50000 and no active deposit.

    Score = balance points (200000->3, 100000->2, else 1) + 180-day successful
    salary transactions (4->2, 2->1) + 90-day deposits screen events (5->2,
    2->1). One deposit offer for all (highest rate, then lowest id); channel
    manager_call when its minimum income is >= 50000, else email.
    """
    offer = best_per_key(
        active_offers_by_type(tables["offers"], tables["products"], ["deposit"]),
        ["product_type"],
        [F.col("interest_rate").desc_nulls_last(), F.col("offer_id").asc_nulls_first()],
    ).select("offer_id", "min_income")
    balances = holding_summary(tables["client_products"]).select("client_id", "avg_balance")
    clients = (
        active_clients(tables, "full_name")
        .join(balances, "client_id")
        .where(F.col("avg_balance") >= 50000)
        .join(clients_holding(tables, ["deposit"]), "client_id", "left_anti")
    )
    salary = client_transaction_measures(
        tables,
        {
            "salary_transactions_count": (
                "count",
                F.when((F.col("status") == SUCCESS) & (F.col("transaction_type") == "salary"), F.lit(1)),
            )
        },
        since=days_ago(as_of, 180),
    )
    app = client_app_counts(
        tables, {"deposit_views": F.col("screen_name") == "deposits_screen"}, since=days_ago(as_of, 90)
    )
    out = zero_fill(
        clients.join(salary, "client_id", "left").join(app, "client_id", "left"),
        {"salary_transactions_count": "bigint", "deposit_views": "bigint"},
    ).join(newest_segment_name(tables), "client_id", "left")
    score = (
        tier(F.col("avg_balance"), [(200000, 3), (100000, 2)], 1)
        + tier(F.col("salary_transactions_count"), [(4, 2), (2, 1)], 0)
        + tier(F.col("deposit_views"), [(5, 2), (2, 1)], 0)
    ).cast("int")
    chosen = offer.select(F.struct("offer_id", "min_income")).scalar()
    offer_id, min_income = chosen["offer_id"], chosen["min_income"]
    return out.where(offer_id.isNotNull()).select(
        "client_id",
        "full_name",
        segment_or_unclassified().alias("segment_name"),
        "avg_balance",
        "salary_transactions_count",
        score.alias("deposit_score"),
        offer_id.alias("offer_id"),
        F.when(min_income >= 50000, "manager_call").otherwise("email").alias("channel"),
    )


def insurance_cross_sell_audience(tables: Mapping[str, DataFrame], *, as_of: dt.date) -> DataFrame:
    """Active borrowers (credit card, mortgage or cash loan) without active insurance.

    Score = 90-day insurance screen views (5->3, 2->2, else 1) + 90-day
    successful travel, pharmacy and fuel spending (40000->3, 15000->2, else 1).
    One insurance offer for all: highest limit, then lowest id.
    """
    offer = best_per_key(
        active_offers_by_type(tables["offers"], tables["products"], ["insurance"]),
        ["product_type"],
        [F.col("limit_amount").desc_nulls_last(), F.col("offer_id").asc_nulls_first()],
    ).select("offer_id", "offer_name")
    clients = (
        active_clients(tables, "full_name")
        .join(clients_holding(tables, BORROWING_TYPES), "client_id", "left_semi")
        .join(clients_holding(tables, ["insurance"]), "client_id", "left_anti")
    )
    spend = client_transaction_measures(
        tables,
        {
            "lifestyle_spending_amount": (
                "sum",
                F.when(
                    (F.col("status") == SUCCESS) & F.col("merchant_category").isin(list(LIFESTYLE_CATEGORIES)),
                    F.col("amount"),
                ),
            )
        },
        since=days_ago(as_of, 90),
    )
    app = client_app_counts(
        tables,
        {"insurance_screen_views": F.col("screen_name") == "insurance_screen"},
        since=days_ago(as_of, 90),
    )
    out = zero_fill(
        clients.join(spend, "client_id", "left").join(app, "client_id", "left"),
        {"lifestyle_spending_amount": "double", "insurance_screen_views": "bigint"},
    )
    chosen = offer.select(F.struct("offer_id", "offer_name")).scalar()
    offer_id = chosen["offer_id"]
    score = (
        tier(F.col("insurance_screen_views"), [(5, 3), (2, 2)], 1)
        + tier(F.col("lifestyle_spending_amount"), [(40000, 3), (15000, 2)], 1)
    ).cast("int")
    return out.where(offer_id.isNotNull()).select(
        "client_id",
        "full_name",
        offer_id.alias("offer_id"),
        chosen["offer_name"].alias("offer_name"),
        "insurance_screen_views",
        "lifestyle_spending_amount",
        score.alias("insurance_score"),
    )


def premium_upgrade_audience(tables: Mapping[str, DataFrame], *, as_of: dt.date) -> DataFrame:
    """Clients whose newest segment is mass or salary and whose premium score exceeds 2.

    Score = 180-day turnover (400000->3, 150000->2, else 1) + active holdings
    (4->2, 2->1) + mean active balance (120000->2, 50000->1) + 90-day app
    events (40->2, 15->1).
    """
    segs = newest_segment_name(tables).where(F.col("segment_name").isin("mass", "salary"))
    turnover = client_transaction_measures(
        tables,
        turnover_measures(as_of, {"total_turnover_180d": 180}),
        since=days_ago(as_of, 180),
    )
    app = client_app_counts(tables, {"app_events_90d": F.lit(True)}, since=days_ago(as_of, 90))
    out = zero_fill(
        segs.join(turnover, "client_id", "left")
        .join(holding_summary(tables["client_products"]), "client_id", "left")
        .join(app, "client_id", "left"),
        {"total_turnover_180d": "double", "active_products_count": "bigint", "avg_balance": "double", "app_events_90d": "bigint"},
    )
    score = (
        tier(F.col("total_turnover_180d"), [(400000, 3), (150000, 2)], 1)
        + tier(F.col("active_products_count"), [(4, 2), (2, 1)], 0)
        + tier(F.col("avg_balance"), [(120000, 2), (50000, 1)], 0)
        + tier(F.col("app_events_90d"), [(40, 2), (15, 1)], 0)
    ).cast("int")
    return (
        out.withColumn("premium_score", score)
        .where(F.col("premium_score") > 2)
        .select(
            "client_id",
            "segment_name",
            "total_turnover_180d",
            "active_products_count",
            "avg_balance",
            "app_events_90d",
            "premium_score",
        )
    )


def retention_inactive_clients(tables: Mapping[str, DataFrame], *, as_of: dt.date, idle_days: int = 60) -> DataFrame:
    """Active clients whose last transaction or app event is more than ``idle_days`` old.

    A missing source date counts as ``as_of - 9999``. Attaches the client's
    active holding with the latest activity (or open) date and the lowest-id
    active offer whose name contains "retention", else a default name.
    """
    floor = F.lit(as_of - dt.timedelta(days=9999))
    last_tx = client_transaction_measures(
        tables, {"last_transaction_date": ("max", F.to_date("transaction_date"))}
    )
    last_app = app_events_source(tables)[0].groupBy("client_id").agg(F.max(F.to_date("event_time")).alias("last_app_event_date"))
    idle = (
        active_clients(tables, "full_name")
        .join(last_tx, "client_id", "left")
        .join(last_app, "client_id", "left")
        .withColumn(
            "last_activity_date",
            F.greatest(F.coalesce("last_transaction_date", floor), F.coalesce("last_app_event_date", floor)),
        )
        .where(F.col("last_activity_date") < F.lit(as_of - dt.timedelta(days=idle_days)))
    )
    holding = best_per_key(
        tables["client_products"].where(F.col("status") == "active"),
        ["client_id"],
        [F.coalesce("last_activity_date", "open_date").desc_nulls_last(), F.col("client_product_id").desc_nulls_last()],
    ).join(bounded_broadcast(tables["products"].select("product_id", "product_name", "product_type")), "product_id", "left")
    offer = (
        tables["offers"]
        .where(F.col("is_active") & F.lower("offer_name").contains("retention"))
        .orderBy(F.col("offer_id").asc_nulls_last())
        .limit(1)
    )
    chosen = offer.select(F.struct("offer_id", "offer_name")).scalar()
    offer_id, offer_name = chosen["offer_id"], chosen["offer_name"]
    return idle.join(
        holding.select(
            "client_id",
            F.col("product_name").alias("last_active_product_name"),
            F.col("product_type").alias("last_active_product_type"),
        ),
        "client_id",
        "left",
    ).select(
        "client_id",
        "full_name",
        "last_transaction_date",
        "last_app_event_date",
        "last_activity_date",
        "last_active_product_name",
        "last_active_product_type",
        offer_id.alias("offer_id"),
        F.when(offer_id.isNull(), F.lit("retention_campaign_default")).otherwise(offer_name).alias("offer_name"),
    )
