"""Campaign and assignment marts: funnels, product conversion, delivery
failures, duplicate assignments and expiry.

Mailing events are aggregated per assignment (``client_offer_id``) before any
join, so each join is one-to-one on assignments and the campaign rollup only
sees one row per assignment.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.operators.joins import bounded_broadcast
from campaignlake.functions import safe_ratio

# Delivery status ids: 1 success, 2 failed, 3 pending, 4 blocked, 5 invalid_contact.
SUCCESS_STATUS_ID = 1
FAILED_STATUS_IDS = (2, 3, 4, 5)
CLOSED_STATUSES = ("accepted", "rejected", "expired")

FUNNEL_COLUMNS = (
    "campaign_id",
    "campaign_name",
    "campaign_status",
    "total_client_offers",
    "sent_count",
    "delivered_count",
    "opened_count",
    "clicked_count",
    "accepted_count",
    "failed_count",
    "delivery_rate",
    "open_rate",
    "click_rate",
    "conversion_rate",
)


def _with_rates(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "delivery_rate": safe_ratio(F.col("delivered_count"), F.col("sent_count")),
            "open_rate": safe_ratio(F.col("opened_count"), F.col("delivered_count")),
            "click_rate": safe_ratio(F.col("clicked_count"), F.col("opened_count")),
            "conversion_rate": safe_ratio(F.col("accepted_count"), F.col("sent_count")),
        }
    )


def assignment_flags(mailing_events: DataFrame, sent_event: str = "sent") -> DataFrame:
    """Per ``client_offer_id``, 0/1 flags: sent, delivered, opened, clicked, failed.

    failed: a ``failed`` event or an event with a failing delivery status
    (2..5; unknown or null ids do not fail). ``max`` is unaffected by repeated
    event rows, so no de-duplication is needed.
    """
    def flag(cond):
        return F.max(F.when(cond, 1).otherwise(0))

    et = F.col("event_type")
    return mailing_events.groupBy("client_offer_id").agg(
        flag(et == sent_event).alias("is_sent"),
        flag(et == "delivered").alias("is_delivered"),
        flag(et == "opened").alias("is_opened"),
        flag(et == "clicked").alias("is_clicked"),
        flag((et == "failed") | F.col("delivery_status_id").isin(list(FAILED_STATUS_IDS))).alias("is_failed"),
    )


def funnel_from_flags(campaigns: DataFrame, client_offers: DataFrame, flags: DataFrame) -> DataFrame:
    """Per campaign, sums of per-assignment flags plus accepted assignments and rates."""
    per_assignment = client_offers.select("client_offer_id", "campaign_id", "offer_status").join(
        flags, "client_offer_id", "left"
    )
    per_campaign = per_assignment.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("total_client_offers"),
        *[
            F.sum(F.coalesce(F.col(f"is_{n}"), F.lit(0))).cast("bigint").alias(f"{n}_count")
            for n in ("sent", "delivered", "opened", "clicked")
        ],
        F.count_if(F.col("offer_status") == "accepted").alias("accepted_count"),
        F.sum(F.coalesce(F.col("is_failed"), F.lit(0))).cast("bigint").alias("failed_count"),
    )
    counts = [c for c in FUNNEL_COLUMNS[3:10]]
    out = (
        campaigns.select("campaign_id", "campaign_name", F.col("status").alias("campaign_status"))
        .join(per_campaign, "campaign_id", "left")
        .withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in counts})
    )
    return _with_rates(out).select(*FUNNEL_COLUMNS)


def campaign_performance_dashboard(tables: Mapping[str, DataFrame], *, sent_event: str = "sent") -> DataFrame:
    """Funnel counts and rates per campaign, each assignment counted once."""
    flags = assignment_flags(tables["mailing_events"], sent_event)
    return funnel_from_flags(tables["campaigns"], tables["client_offers"], flags)


def campaign_event_funnel(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Funnel counted over joined assignment and event rows (an assignment with
    three events counts three times). Computed from per-assignment event
    counts: an assignment contributes ``max(events, 1)`` joined rows."""
    types = ("delivered", "opened", "clicked", "failed")
    ev = tables["mailing_events"].select("event_id", "client_offer_id", "event_type").distinct()
    counts = ev.groupBy("client_offer_id").agg(
        F.count(F.lit(1)).alias("n_events"), *[F.count_if(F.col("event_type") == t).alias(f"n_{t}") for t in types]
    )
    rows = F.greatest(F.coalesce(F.col("n_events"), F.lit(0)), F.lit(1))
    per_assignment = (
        tables["client_offers"].select("client_offer_id", "campaign_id", "offer_status").join(counts, "client_offer_id", "left")
    )
    per_campaign = per_assignment.groupBy("campaign_id").agg(
        F.sum(rows).alias("total_client_offers"),
        F.sum(F.when(F.col("offer_status") == "sent", rows).otherwise(0)).alias("sent_count"),
        *[F.sum(F.coalesce(F.col(f"n_{t}"), F.lit(0))).alias(f"{t}_count") for t in ("delivered", "opened", "clicked")],
        F.sum(F.when(F.col("offer_status") == "accepted", rows).otherwise(0)).alias("accepted_count"),
        F.sum(F.coalesce(F.col("n_failed"), F.lit(0))).alias("failed_count"),
    )
    counts_cols = list(FUNNEL_COLUMNS[3:10])
    out = (
        tables["campaigns"]
        .select("campaign_id", "campaign_name", F.col("status").alias("campaign_status"))
        .join(per_campaign, "campaign_id", "left")
        .withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in counts_cols})
    )
    return _with_rates(out).select(*FUNNEL_COLUMNS)


def product_conversion_analysis(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per product type: assignments, opened, accepted, rejected and acceptance rate.

    Offers and products are fixed-size dimensions and are broadcast.
    """
    opened = (
        tables["mailing_events"].where(F.col("event_type") == "opened").select("client_offer_id").distinct()
        .withColumn("opened", F.lit(1))
    )
    dims = bounded_broadcast(
        tables["offers"].select("offer_id", "product_id").join(tables["products"].select("product_id", "product_type"), "product_id"),
        tables["offers"],
        tables["products"],
    )
    rows = (
        tables["client_offers"].select("client_offer_id", "offer_id", "offer_status")
        .join(dims, "offer_id")
        .join(opened, "client_offer_id", "left")
    )
    return rows.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("total_offers"),
        F.count("opened").alias("opened_offers"),
        F.count_if(F.col("offer_status") == "accepted").alias("accepted_offers"),
        F.count_if(F.col("offer_status") == "rejected").alias("rejected_offers"),
    ).withColumn("conversion_rate", F.col("accepted_offers").cast("double") / F.col("total_offers"))


def delivery_failure_analysis(
    tables: Mapping[str, DataFrame], *, min_events: int = 10, min_failure_pct: float = 10.0
) -> DataFrame:
    """Channel and error-code pairs whose events fail more than ``min_failure_pct`` percent.

    failed: a ``failed`` event or a delivery status other than success (null
    and unknown ids included). Codes are kept as stored; null becomes
    ``NO_ERROR_CODE``.
    """
    ev = tables["mailing_events"].select("event_id", "client_offer_id", "event_type", "delivery_status_id", "error_code").distinct()
    rows = ev.join(tables["client_offers"].select("client_offer_id", "channel"), "client_offer_id")
    failed = (F.col("event_type") == "failed") | ~F.coalesce(F.col("delivery_status_id") == SUCCESS_STATUS_ID, F.lit(False))
    grouped = rows.groupBy("channel", F.coalesce(F.col("error_code"), F.lit("NO_ERROR_CODE")).alias("error_code")).agg(
        F.count(F.lit(1)).alias("total_events"), F.count_if(failed).alias("failed_events")
    )
    return (
        grouped.withColumn("failure_rate", F.col("failed_events").cast("double") / F.col("total_events") * 100.0)
        .where((F.col("total_events") >= min_events) & (F.col("failure_rate") > min_failure_pct))
        .select("channel", "error_code", "total_events", "failed_events", "failure_rate")
    )


def duplicate_client_offers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(client, offer, campaign) triples assigned more than once, with first and last dates."""
    groups = (
        tables["client_offers"]
        .groupBy("client_id", "offer_id", "campaign_id")
        .agg(
            F.count(F.lit(1)).alias("duplicate_count"),
            F.min("assigned_date").alias("first_assigned_date"),
            F.max("assigned_date").alias("last_assigned_date"),
        )
        .where(F.col("duplicate_count") > 1)
    )
    clients = tables["bank_clients"].select("client_id", "person_code", "full_name")
    return groups.join(clients, "client_id", "left").select(
        "client_id",
        "person_code",
        "full_name",
        "offer_id",
        "campaign_id",
        "duplicate_count",
        "first_assigned_date",
        "last_assigned_date",
    )


def expires_now(as_of: dt.date | F.Column) -> F.Column:
    """Past ``valid_until`` with a non-null status other than accepted, rejected or expired."""
    return (F.col("valid_until") < F.lit(as_of)) & F.col("offer_status").isNotNull() & ~F.col("offer_status").isin(
        list(CLOSED_STATUSES)
    )


def expired_offer_cleanup_candidate(tables: Mapping[str, DataFrame], *, as_of: dt.date) -> DataFrame:
    """Past-due open assignments to mark expired; the source rows are not changed."""
    return tables["client_offers"].where(expires_now(as_of)).select(
        "client_offer_id", "client_id", "offer_id", "campaign_id", "valid_until", F.lit("expired").alias("new_offer_status")
    )
