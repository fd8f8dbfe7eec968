"""Client-level marts: profile scoring, best channel, app-based offer
recommendation, transaction segmentation, top clients by value, and the
current-contact / current-segment / activity-feature tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.operators.joins import bounded_broadcast
from campaignlake.functions import days_ago, tier
from campaignlake.operators.activity import (
    ROLLUP,
    app_events_source,
    SUCCESS,
    client_activity_features as _client_activity_features,
    unique_app_events,
    unique_transactions,
)
from campaignlake.operators.latest import best_per_key, latest_contact, latest_segment
from campaignlake.operators.offers import best_offer_per_type
from campaignlake.plans.audiences import newest_segment_name, segment_or_unclassified
from campaignlake.plans.base import active_clients

BONUS_CHANNELS = ("sms", "email", "push")

# Screen viewed most -> product type to recommend; every other screen -> credit_card.
SCREEN_PRODUCT_TYPE = {
    "loans_screen": "cash_loan",
    "deposits_screen": "deposit",
    "insurance_screen": "insurance",
}


def latest_client_contact(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Current contact record per client: latest ``updated_at`` (null oldest), then highest ``contact_id``."""
    cols = ["client_id", "contact_id", "phone", "email", "viber_id", "push_token", "preferred_channel", "is_verified", "updated_at"]
    return latest_contact(tables["client_contacts"]).select(*cols)


def latest_client_segment(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Current segment record per client: latest ``updated_at`` (null oldest), then highest ``segment_id``."""
    cols = ["client_id", "segment_id", "segment_name", "segment_score", "income_group", "risk_level", "updated_at"]
    return latest_segment(tables["client_segments"]).select(*cols)


def client_activity_features(tables: Mapping[str, DataFrame], *, as_of: dt.date) -> DataFrame:
    """Shared activity measures per client (see ``operators.activity``)."""
    return _client_activity_features(tables, as_of)


def client_profile_scoring(tables: Mapping[str, DataFrame], *, as_of: dt.date) -> DataFrame:
    """One scored profile per active client.

    final_score = 90-day turnover (200000->3, 80000->2, else 1) + active
    holdings (4->2, 2->1) + 30-day app events (20->2, 8->1) + 1 when accepted
    offers outnumber rejected ones.
    """
    features = _client_activity_features(tables, as_of, active_clients(tables, "person_code", "full_name"))
    contact = latest_contact(tables["client_contacts"]).select("client_id", "preferred_channel")
    out = (
        features.join(newest_segment_name(tables), "client_id", "left")
        .join(contact, "client_id", "left")
    )
    score = (
        tier(F.col("turnover_90d"), [(200000, 3), (80000, 2)], 1)
        + tier(F.col("active_products_count"), [(4, 2), (2, 1)], 0)
        + tier(F.col("app_events_30d"), [(20, 2), (8, 1)], 0)
        + F.when(F.col("accepted_offers_count") > F.col("rejected_offers_count"), 1).otherwise(0)
    ).cast("int")
    return out.select(
        "client_id",
        "person_code",
        "full_name",
        segment_or_unclassified().alias("segment_name"),
        F.coalesce(F.col("preferred_channel"), F.lit("email")).alias("preferred_channel"),
        F.coalesce("active_products_count", F.lit(0).cast("bigint")).alias("active_products_count"),
        F.coalesce("turnover_90d", F.lit(0.0)).alias("total_amount_90d"),
        F.coalesce("app_events_30d", F.lit(0).cast("bigint")).alias("app_events_30d"),
        F.coalesce("accepted_offers_count", F.lit(0).cast("bigint")).alias("accepted_offers_count"),
        F.coalesce("rejected_offers_count", F.lit(0).cast("bigint")).alias("rejected_offers_count"),
        score.alias("final_score"),
    )


def assignment_event_counts(mailing_events: DataFrame, event_types) -> DataFrame:
    """Per ``client_offer_id``: ``n_events`` and one ``n_<type>`` count per event type.

    Repeated ``event_id`` rows count once. Aggregating events before joining
    them to assignments keeps the join one-to-one.
    """
    ev = mailing_events.select("event_id", "client_offer_id", "event_type").distinct()
    return ev.groupBy("client_offer_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        *[F.count_if(F.col("event_type") == t).alias(f"n_{t}") for t in event_types],
    )


def client_best_channel(tables: Mapping[str, DataFrame], *, sent_event: str = "sent") -> DataFrame:
    """Per client, the mailing channel with the best weighted engagement.

    Over assignments left-joined to their events, grouped by client and the
    assignment's channel, keeping groups with a ``sent_event`` event. Score in
    tenths: 2 per delivered, 3 per opened, 5 per clicked, 10 per joined row of
    an accepted assignment, plus 5 when any contact row prefers that channel
    (sms, email or push only). Best by score, accepted rows, then channel.
    """
    types = sorted({sent_event, "delivered", "opened", "clicked"})
    counts = assignment_event_counts(tables["mailing_events"], types)
    rows = tables["client_offers"].select("client_offer_id", "client_id", "channel", "offer_status").join(
        counts, "client_offer_id", "left"
    )
    joined_rows = F.greatest(F.coalesce("n_events", F.lit(0)), F.lit(1))
    grouped = (
        rows.groupBy("client_id", "channel")
        .agg(
            F.sum(F.coalesce(F.col(f"n_{sent_event}"), F.lit(0))).alias("sent"),
            F.sum(F.coalesce("n_delivered", F.lit(0))).alias("delivered"),
            F.sum(F.coalesce("n_opened", F.lit(0))).alias("opened"),
            F.sum(F.coalesce("n_clicked", F.lit(0))).alias("clicked"),
            F.sum(F.when(F.col("offer_status") == "accepted", joined_rows).otherwise(0)).alias("accepted"),
        )
        .where(F.col("sent") > 0)
    )
    preferred = (
        tables["client_contacts"]
        .where(F.col("preferred_channel").isin(list(BONUS_CHANNELS)))
        .select("client_id", F.col("preferred_channel").alias("channel"))
        .distinct()
        .withColumn("preferred", F.lit(True))
    )
    scored = grouped.join(preferred, ["client_id", "channel"], "left").withColumn(
        "tenths",
        F.col("delivered") * 2
        + F.col("opened") * 3
        + F.col("clicked") * 5
        + F.col("accepted") * 10
        + F.when(F.col("preferred"), 5).otherwise(0),
    )
    best = best_per_key(
        scored,
        ["client_id"],
        [F.col("tenths").desc(), F.col("accepted").desc(), F.col("channel").asc_nulls_first()],
    )
    return best.select("client_id", F.col("channel").alias("best_channel"), (F.col("tenths") / 10.0).alias("channel_score"))


def app_behavior_offer_recommendation(tables: Mapping[str, DataFrame], *, as_of: dt.date, days: int = 30) -> DataFrame:
    """Per app user, the offer matching the screen viewed most in the last ``days`` days."""
    src, rolled = app_events_source(tables)
    if rolled:
        views = src.where(F.col("event_time") >= days_ago(as_of, days)).groupBy("client_id", "screen_name").agg(F.sum("n").alias("views"))
    else:
        views = (
            unique_app_events(src, since=days_ago(as_of, days), columns=["client_id", "screen_name"])
            .groupBy("client_id", "screen_name")
            .agg(F.count(F.lit(1)).alias("views"))
        )
    top = best_per_key(views, ["client_id"], [F.col("views").desc(), F.col("screen_name").asc_nulls_first()])
    mapping = F.lit("credit_card")
    for screen, ptype in reversed(list(SCREEN_PRODUCT_TYPE.items())):
        mapping = F.when(F.col("screen_name") == screen, F.lit(ptype)).otherwise(mapping)
    best = bounded_broadcast(
        best_offer_per_type(tables["offers"], tables["products"]).select(
            F.col("product_type").alias("recommended_product_type"), "offer_id", "offer_name"
        ),
        tables["offers"],
        tables["products"],
    )
    return (
        top.select(
            "client_id",
            F.col("screen_name").alias("top_screen_name"),
            F.col("views").alias("top_screen_views"),
            mapping.alias("recommended_product_type"),
        )
        .join(best, "recommended_product_type", "left")
        .select("client_id", "top_screen_name", "top_screen_views", "recommended_product_type", "offer_id", "offer_name")
    )


def transaction_behavior_segmentation(tables: Mapping[str, DataFrame], *, as_of: dt.date, days: int = 90) -> DataFrame:
    """Clients with successful transactions in ``days`` days, grouped into high, medium and low activity.

    high: count >= 60 or total >= 250000; medium: count >= 25 or total >= 90000.
    The measures are aggregated per (holding, merchant category) first, so the
    distinct-category count needs no per-client set of transactions.
    """
    if ROLLUP in tables:
        rolled = tables[ROLLUP].where((F.col("status") == SUCCESS) & (F.col("transaction_date") >= days_ago(as_of, days)))
        per_holding = rolled.groupBy("client_product_id", "merchant_category").agg(
            F.sum("amount").alias("s"), F.sum("amount_n").alias("n_amount"), F.sum("n").alias("n")
        )
    else:
        tx = unique_transactions(
            tables["account_transactions"].where(F.col("status") == SUCCESS),
            since=days_ago(as_of, days),
            columns=["client_product_id", "merchant_category", "amount"],
        )
        per_holding = tx.groupBy("client_product_id", "merchant_category").agg(
            F.sum("amount").alias("s"), F.count("amount").alias("n_amount"), F.count(F.lit(1)).alias("n")
        )
    owners = tables["client_products"].select("client_product_id", "client_id").where(F.col("client_id").isNotNull())
    per_category = (
        per_holding.join(owners, "client_product_id")
        .groupBy("client_id", "merchant_category")
        .agg(F.sum("s").alias("s"), F.sum("n_amount").alias("n_amount"), F.sum("n").alias("n"))
    )
    per_client = per_category.groupBy("client_id").agg(
        F.sum("s").alias("total_amount"),
        F.sum("n_amount").alias("n_amount"),
        F.sum("n").alias("transactions_count"),
        F.count("merchant_category").alias("distinct_merchant_categories"),
    )
    total = F.coalesce(F.col("total_amount"), F.lit(0.0))
    group = (
        F.when((F.col("transactions_count") >= 60) | (total >= 250000), "high_activity")
        .when((F.col("transactions_count") >= 25) | (total >= 90000), "medium_activity")
        .otherwise("low_activity")
    )
    return per_client.join(newest_segment_name(tables), "client_id", "left").select(
        "client_id",
        "total_amount",
        F.when(F.col("n_amount") > 0, F.col("total_amount") / F.col("n_amount")).alias("avg_amount"),
        "transactions_count",
        "distinct_merchant_categories",
        group.alias("activity_group"),
        segment_or_unclassified().alias("segment_name"),
    )


def high_value_clients_top1000(tables: Mapping[str, DataFrame], *, as_of: dt.date, top_n: int = 1000) -> DataFrame:
    """The ``top_n`` active clients by value score.

    value = 180-day turnover/100000 + mean active balance/50000 + 0.5 * active
    holdings + 0.7 * accepted offers + 90-day app events/20. Ordered by value,
    turnover (both descending) and client id; planned as a distributed top-k.
    """
    out = _client_activity_features(tables, as_of, active_clients(tables, "full_name"))
    value = (
        F.col("turnover_180d") / 100000.0
        + F.col("avg_balance") / 50000.0
        + F.col("active_products_count") * 5 / 10.0
        + F.col("accepted_offers_count") * 7 / 10.0
        + F.col("app_events_90d") / 20.0
    )
    return (
        out.select(
            "client_id",
            "full_name",
            F.col("turnover_180d").alias("total_turnover_180d"),
            "avg_balance",
            "active_products_count",
            "accepted_offers_count",
            "app_events_90d",
            value.alias("value_score"),
        )
        .orderBy(F.col("value_score").desc(), F.col("total_turnover_180d").desc(), F.col("client_id").asc())
        .limit(top_n)
    )
