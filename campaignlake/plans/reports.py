"""Flat-file reports, documented ad-hoc queries and the integrity report.

The flat reports all derive from one base (``flat_mailing_base``): active
clients' assignments of active offers, minus expired and rejected ones.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.operators.joins import bounded_broadcast
from campaignlake.operators.activity import SUCCESS, unique_app_events, unique_transactions
from campaignlake.plans.audiences import newest_segment_name
from campaignlake.sources.schemas import SOURCE_TABLES

FAILED_STATUS_ID = 2

# Documented foreign keys: (child table, child column, parent table, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("client_contacts", "client_id", "bank_clients", "client_id"),
    ("client_segments", "client_id", "bank_clients", "client_id"),
    ("client_products", "client_id", "bank_clients", "client_id"),
    ("app_clickstream", "client_id", "bank_clients", "client_id"),
    ("client_offers", "client_id", "bank_clients", "client_id"),
    ("client_products", "product_id", "products", "product_id"),
    ("offers", "product_id", "products", "product_id"),
    ("app_clickstream", "product_id", "products", "product_id"),
    ("account_transactions", "client_product_id", "client_products", "client_product_id"),
    ("client_offers", "offer_id", "offers", "offer_id"),
    ("client_offers", "campaign_id", "campaigns", "campaign_id"),
    ("mailing_events", "client_offer_id", "client_offers", "client_offer_id"),
)


def flat_mailing_base(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Assignments of active clients and active offers, without expired or rejected ones.

    A null status stays. ``client_segment`` is the newest segment name,
    ``product_type`` the offer's product type (null when unknown).
    """
    clients = tables["bank_clients"].where(F.col("is_active")).select("client_id", "full_name")
    offers = (
        tables["offers"]
        .where(F.col("is_active"))
        .select("offer_id", "offer_name", "product_id")
        .join(tables["products"].select("product_id", "product_type"), "product_id", "left")
    )
    status = F.col("offer_status")
    return (
        tables["client_offers"]
        .where(status.isNull() | ~status.isin("expired", "rejected"))
        .select("client_offer_id", "client_id", "offer_id", "offer_status", "channel")
        .join(clients, "client_id")
        .join(bounded_broadcast(offers, tables["offers"], tables["products"]), "offer_id")
        .join(newest_segment_name(tables).withColumnRenamed("segment_name", "client_segment"), "client_id", "left")
        .select(
            "client_offer_id",
            "client_id",
            "offer_id",
            "offer_status",
            "channel",
            "full_name",
            "client_segment",
            "offer_name",
            "product_type",
        )
    )


def count_by(base: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Rows per non-null ``column``, most first."""
    return (
        base.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(alias or column))
        .agg(F.count(F.lit(1)).alias("offers_count"))
        .orderBy(F.col("offers_count").desc(), F.col(alias or column))
    )


def offers_by_channel(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Flat mailing-base assignments per channel, most first."""
    return count_by(flat_mailing_base(tables), "channel")


def offers_by_product(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Flat mailing-base assignments per product type, most first."""
    return count_by(flat_mailing_base(tables), "product_type")


def clients_by_segment(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct clients per segment in the flat mailing base, most first."""
    return (
        flat_mailing_base(tables)
        .where(F.col("client_segment").isNotNull())
        .groupBy("client_segment")
        .agg(F.count_distinct("client_id").alias("clients_count"))
        .orderBy(F.col("clients_count").desc(), F.col("client_segment"))
    )


def offer_conversion(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row: assignments now accepted, now sent, and accepted/sent to 6 places (0.0 if none sent)."""
    base = flat_mailing_base(tables)
    return base.agg(
        F.count_if(F.col("offer_status") == "accepted").alias("accepted"),
        F.count_if(F.col("offer_status") == "sent").alias("sent"),
    ).withColumn(
        "offer_conversion",
        F.when(F.col("sent") > 0, F.bround(F.col("accepted") / F.col("sent"), 6)).otherwise(F.lit(0.0)),
    )


def delivery_errors(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Failed-status mailing events per trimmed, non-empty error code, most first."""
    code = F.regexp_replace(F.coalesce(F.col("error_code"), F.lit("")), r"^\s+|\s+$", "")
    return (
        tables["mailing_events"]
        .where(F.col("delivery_status_id") == FAILED_STATUS_ID)
        .select("event_id", code.alias("error_code"))
        .distinct()
        .where(F.col("error_code") != "")
        .groupBy("error_code")
        .agg(F.count(F.lit(1)).alias("errors_count"))
        .orderBy(F.col("errors_count").desc(), F.col("error_code"))
    )


FLAT_REPORTS = {
    "flat_mailing_base": flat_mailing_base,
    "offers_by_channel": offers_by_channel,
    "offers_by_product": offers_by_product,
    "clients_by_segment": clients_by_segment,
    "offer_conversion": offer_conversion,
    "delivery_errors": delivery_errors,
}


# ------------------------------------------------------------ ad-hoc queries


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Stored rows of every source table, repeats included."""
    parts = [tables[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name in SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def contactable_offers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Active clients' open assignments of active offers, joined to every contact and segment row."""
    clients = tables["bank_clients"].where(F.col("is_active")).select("client_id", "person_code", "full_name")
    offers = bounded_broadcast(tables["offers"].where(F.col("is_active")).select("offer_id", "offer_name"))
    assignments = (
        tables["client_offers"]
        .where(F.col("offer_status").isin("prepared", "sent", "delivered", "opened"))
        .select("client_id", "offer_id", "channel", "score")
        .join(offers, "offer_id")
    )
    return (
        clients.join(tables["client_contacts"].select("client_id", "phone", "email"), "client_id")
        .join(tables["client_segments"].select("client_id", "segment_name"), "client_id")
        .join(assignments, "client_id")
        .select("client_id", "person_code", "full_name", "phone", "email", "segment_name", "offer_name", "channel", "score")
    )


def offers_per_campaign(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Assignments per campaign name (campaigns sharing a name count together), most first."""
    campaigns = bounded_broadcast(tables["campaigns"].select("campaign_id", "campaign_name"))
    per_campaign = tables["client_offers"].groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_campaign.join(campaigns, "campaign_id")
        .groupBy("campaign_name")
        .agg(F.sum("n").alias("offers_count"))
        .orderBy(F.col("offers_count").desc(), F.col("campaign_name"))
    )


def top_app_users(tables: Mapping[str, DataFrame], *, top_n: int = 20) -> DataFrame:
    """The ``top_n`` known clients with the most app events of all time."""
    counts = unique_app_events(tables["app_clickstream"], columns=["client_id"]).groupBy("client_id").agg(F.count(F.lit(1)).alias("app_events_count"))
    return (
        counts.join(tables["bank_clients"].select("client_id", "full_name"), "client_id")
        .select("client_id", "full_name", "app_events_count")
        .orderBy(F.col("app_events_count").desc(), F.col("client_id").asc())
        .limit(top_n)
    )


def top_spenders(tables: Mapping[str, DataFrame], *, top_n: int = 20) -> DataFrame:
    """The ``top_n`` known clients by all-time successful amount."""
    tx = unique_transactions(
        tables["account_transactions"].where(F.col("status") == SUCCESS), columns=["client_product_id", "amount"]
    )
    per_holding = tx.groupBy("client_product_id").agg(F.sum("amount").alias("s"), F.count(F.lit(1)).alias("n"))
    per_client = (
        per_holding.join(tables["client_products"].select("client_product_id", "client_id"), "client_product_id")
        .groupBy("client_id")
        .agg(F.sum("s").alias("total_amount"), F.sum("n").alias("transactions_count"))
    )
    return (
        per_client.join(tables["bank_clients"].select("client_id", "full_name"), "client_id")
        .select("client_id", "full_name", "total_amount", "transactions_count")
        .orderBy(F.col("total_amount").desc_nulls_last(), F.col("client_id").asc())
        .limit(top_n)
    )


def reference_integrity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per documented foreign key: child rows with a value, and those with no parent.

    Child rows are first counted per key value (map-side partial aggregation),
    so a key carrying a large share of rows is one row before the anti-join.
    """
    parts = []
    for child, col, parent, pcol in REFERENCES:
        per_value = tables[child].where(F.col(col).isNotNull()).groupBy(F.col(col).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        # Parent keys are unique (the first column of each parent table).
        parents = tables[parent].select(F.col(pcol).alias("k"), F.lit(True).alias("known"))
        parts.append(
            per_value.join(parents, "k", "left")
            .agg(
                F.sum("n").alias("checked_rows"),
                F.sum(F.when(F.col("known").isNull(), F.col("n"))).alias("orphan_rows"),
            )
            .select(
                F.lit(f"{child}.{col}").alias("reference"),
                F.coalesce("checked_rows", F.lit(0)).cast("bigint").alias("checked_rows"),
                F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
