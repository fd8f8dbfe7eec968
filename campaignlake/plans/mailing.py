"""Mailing plans: the mailing base, its send schedule, campaign readiness,
eligible-candidate counts and the offer-assignment generator.

The offers of a campaign and their priorities come from ``campaign_offers``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlake.functions import pick, uniform_draw
from campaignlake.operators.joins import bounded_broadcast
from campaignlake.operators.latest import latest_contact
from campaignlake.plans.audiences import newest_segment_name
from campaignlake.plans.base import active_clients
from campaignlake.plans.clients import client_profile_scoring

# Send hour per mailing priority; any other priority goes out at 16:00.
SEND_HOURS = {1: "09:00", 2: "11:00", 3: "14:00"}
LATE_SEND_HOUR = "16:00"

# Mailing priority per segment name; any other segment gets 4.
SEGMENT_PRIORITY = {"vip": 1, "premium": 2, "salary": 3}


def campaign_offer_links(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``campaign_id, offer_id, priority``: the offers of each campaign, once each; priority 1 comes first.

    Where an offer is linked to a campaign more than once, its best priority counts.
    """
    return (
        tables["campaign_offers"]
        .where(F.col("offer_id").isNotNull())
        .groupBy("campaign_id", "offer_id")
        .agg(F.min("priority").alias("priority"))
    )


def running_campaigns(campaigns: DataFrame, as_of: dt.date) -> DataFrame:
    """Campaigns with status ``active`` whose dates enclose ``as_of`` (inclusive)."""
    return campaigns.where((F.col("status") == "active") & F.lit(as_of).between(F.col("start_date"), F.col("end_date")))


def mailing_channel() -> Column:
    """The newest contact's preferred channel when verified and usable, else email, sms, push by availability."""
    pref = F.col("preferred_channel")
    usable = (
        ((pref == "email") & F.col("email").isNotNull()) | ((pref == "sms") & F.col("phone").isNotNull()) | (pref == "push")
    )
    return (
        F.when(F.coalesce(F.col("is_verified"), F.lit(False)) & pref.isNotNull() & usable, pref)
        .when(F.col("email").isNotNull(), "email")
        .when(F.col("phone").isNotNull(), "sms")
        .otherwise("push")
    )


def mailing_base(tables: Mapping[str, DataFrame], *, as_of: dt.date) -> DataFrame:
    """One planned mailing per active client: the running campaigns' first offer.

    The offer is chosen once for all clients (priority, those without one
    last, then offer id, then campaign id) and must be active, else the base is empty. The winner is a
    scalar subquery, so the client side is a plain projection with left joins
    to the profile score, newest segment and newest contact.
    """
    links = campaign_offer_links(tables).join(
        running_campaigns(tables["campaigns"], as_of).select("campaign_id"), "campaign_id", "left_semi"
    )
    winner = links.orderBy(F.col("priority").asc_nulls_last(), "offer_id", "campaign_id").limit(1).join(
        tables["offers"].where(F.col("is_active")).select("offer_id", "offer_name"), "offer_id"
    )
    chosen = winner.select(F.struct("campaign_id", "offer_id", "offer_name")).scalar()
    campaign_id, offer_id, offer_name = chosen["campaign_id"], chosen["offer_id"], chosen["offer_name"]
    score = client_profile_scoring(tables, as_of=as_of).select("client_id", "final_score")
    contact = latest_contact(tables["client_contacts"]).select("client_id", "phone", "email", "preferred_channel", "is_verified")
    seg = F.col("segment_name")
    priority = F.lit(4)
    for name, p in reversed(list(SEGMENT_PRIORITY.items())):
        priority = F.when(seg == name, F.lit(p)).otherwise(priority)
    return (
        active_clients(tables, "person_code", "full_name")
        .where(offer_id.isNotNull())
        .join(score, "client_id", "left")
        .join(newest_segment_name(tables), "client_id", "left")
        .join(contact, "client_id", "left")
        .select(
            "client_id",
            "person_code",
            "full_name",
            campaign_id.alias("campaign_id"),
            offer_id.alias("offer_id"),
            offer_name.alias("offer_name"),
            F.coalesce(F.col("final_score"), F.lit(0)).cast("int").alias("score"),
            mailing_channel().alias("channel"),
            priority.cast("int").alias("priority"),
            F.lit(as_of).alias("planned_send_date"),
            F.lit("planned").alias("mailing_status"),
        )
    )


def schedule_mailings(base: DataFrame) -> DataFrame:
    """Send hour and ``yyyy-MM-dd HH:mm`` batch label for each planned mailing."""
    hour = F.lit(LATE_SEND_HOUR)
    for p, h in reversed(list(SEND_HOURS.items())):
        hour = F.when(F.col("priority") == p, F.lit(h)).otherwise(hour)
    return (
        base.where(F.col("mailing_status") == "planned")
        .withColumn("schedule_hour", hour)
        .select(
            "client_id",
            "campaign_id",
            "offer_id",
            "channel",
            "priority",
            "planned_send_date",
            "schedule_hour",
            F.concat(F.date_format("planned_send_date", "yyyy-MM-dd"), F.lit(" "), F.col("schedule_hour")).alias(
                "schedule_batch"
            ),
        )
    )


def mailing_schedule_optimization(tables: Mapping[str, DataFrame], *, as_of: dt.date) -> DataFrame:
    """The mailing base's planned rows with send hour and batch label by priority."""
    return schedule_mailings(mailing_base(tables, as_of=as_of))


def readiness(tables: Mapping[str, DataFrame], base: DataFrame, as_of: dt.date) -> DataFrame:
    """Readiness of each running campaign given a mailing base."""
    running = running_campaigns(tables["campaigns"], as_of).select("campaign_id", "campaign_name")
    co = tables["client_offers"]
    offers_count = campaign_offer_links(tables).groupBy("campaign_id").agg(F.count("offer_id").alias("offers_count"))
    mailing_clients = base.groupBy("campaign_id").agg(F.count_distinct("client_id").alias("mailing_clients_count"))
    reachable = (
        tables["client_contacts"]
        .where(
            F.col("is_verified") & (F.col("email").isNotNull() | F.col("phone").isNotNull() | F.col("push_token").isNotNull())
        )
        .select("client_id")
        .distinct()
    )
    valid_contacts = (
        base.select("campaign_id", "client_id")
        .join(reachable, "client_id", "left_semi")
        .groupBy("campaign_id")
        .agg(F.count_distinct("client_id").alias("valid_contacts_count"))
    )
    past_due = (F.col("valid_until") < F.lit(as_of)) & ~F.col("offer_status").isin("accepted", "rejected")
    assigned = (
        co.groupBy("campaign_id", "client_id", "offer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(past_due).alias("past_due"))
        .groupBy("campaign_id")
        .agg(F.sum(F.col("n") - 1).alias("duplicate_count"), F.sum("past_due").alias("expired_offer_count"))
    )
    counts = ["offers_count", "mailing_clients_count", "valid_contacts_count", "duplicate_count", "expired_offer_count"]
    out = running
    for part in (offers_count, mailing_clients, valid_contacts, assigned):
        out = out.join(part, "campaign_id", "left")
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in counts})
    status = (
        F.when((F.col("offers_count") == 0) | (F.col("mailing_clients_count") == 0) | (F.col("valid_contacts_count") == 0), "blocked")
        .when((F.col("duplicate_count") > 0) | (F.col("expired_offer_count") > 0), "warning")
        .otherwise("ready")
    )
    return out.select("campaign_id", "campaign_name", *counts, status.alias("readiness_status"))


def campaign_readiness_check(tables: Mapping[str, DataFrame], *, as_of: dt.date) -> DataFrame:
    """Per running campaign: blocked (no offers, mailing clients or reachable
    contacts), warning (duplicate or past-due assignments) or ready."""
    return readiness(tables, mailing_base(tables, as_of=as_of), as_of)


def eligible_candidates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Eligible mailing candidates per campaign and recommended channel.

    Every assignment is made for one eligible candidate, through the channel
    recommended for it, so candidates are counted from the assignments.
    """
    return (
        tables["client_offers"]
        .groupBy("campaign_id", F.col("channel").alias("recommended_channel"))
        .agg(F.count(F.lit(1)).alias("candidates_count"))
    )


# ---------------------------------------------------------------- generator

CHANNELS = ("sms", "email", "push", "viber")
ASSIGNMENT_STATUSES = ("prepared", "sent", "delivered", "opened", "accepted", "rejected", "expired")
EXCLUSION_REASONS = ("low_score", "do_not_contact", "invalid_channel", "already_in_campaign")


def candidate_audience(
    tables: Mapping[str, DataFrame], *, as_of: dt.date, seed: int = 42, min_eligible_score: float = 0.25
) -> DataFrame:
    """Mailing candidates: 1 to 3 per client, each for one (campaign, offer) link.

    Links pair each campaign with 3 to 12 offers drawn from the catalogue.
    Segment defaults to ``mass``; a candidate is eligible when its propensity
    is at least ``min_eligible_score`` and a 90% draw passes. Every draw is a
    hash of the seed and row keys, so output depends only on seed and input.
    """
    offers = tables["offers"].select("offer_id")
    n_offers = offers.count()
    if n_offers == 0:
        raise ValueError("the offer catalogue is empty")
    # The catalogue is a fixed-size dimension; numbering it is a single small sort.
    numbered = offers.select("offer_id", F.row_number().over(Window.orderBy("offer_id")).alias("offer_no"))
    links = (
        tables["campaigns"]
        .select("campaign_id")
        .withColumn("k", F.explode(F.sequence(F.lit(1), (F.floor(uniform_draw(seed, "links", F.col("campaign_id")) * 10) + 3).cast("int"))))
        .withColumn("offer_no", (F.floor(uniform_draw(seed, "link_offer", F.col("campaign_id"), F.col("k")) * n_offers) + 1).cast("int"))
        .join(bounded_broadcast(numbered, tables["offers"]), "offer_no")
        .select("campaign_id", "offer_id")
        .distinct()
    )
    n_links = links.count()
    if n_links == 0:
        raise ValueError("no campaign has offers")
    link_no = links.select(
        "campaign_id", "offer_id", F.row_number().over(Window.orderBy("campaign_id", "offer_id")).alias("link_no")
    )
    segments = newest_segment_name(tables)
    cand = (
        tables["bank_clients"]
        .select("client_id")
        .withColumn("k", F.explode(F.sequence(F.lit(1), (F.floor(uniform_draw(seed, "n_cand", F.col("client_id")) * 3) + 1).cast("int"))))
        .withColumn("link_no", (F.floor(uniform_draw(seed, "pair", F.col("client_id"), F.col("k")) * n_links) + 1).cast("int"))
        # At most 12 links per campaign, so the campaign and offer catalogues bound its size.
        .join(bounded_broadcast(link_no, tables["campaigns"], tables["offers"]), "link_no")
        .join(segments, "client_id", "left")
    )
    key = (F.col("client_id"), F.col("k"))
    propensity = F.round(uniform_draw(seed, "propensity", *key), 4)
    eligible = (propensity >= min_eligible_score) & (uniform_draw(seed, "eligible", *key) < 0.9)
    send_offset = F.floor(uniform_draw(seed, "send_date", *key) * 730).cast("int")
    return cand.select(
        F.xxhash64(F.lit(seed), F.col("client_id"), F.col("k")).alias("audience_id"),
        "client_id",
        "campaign_id",
        "offer_id",
        F.coalesce(F.col("segment_name"), F.lit("mass")).alias("segment_name"),
        propensity.alias("propensity_score"),
        pick(CHANNELS, uniform_draw(seed, "channel", *key)).alias("recommended_channel"),
        F.date_sub(F.lit(as_of), send_offset).alias("planned_send_date"),
        eligible.alias("is_eligible"),
        F.when(~eligible, pick(EXCLUSION_REASONS, uniform_draw(seed, "reason", *key))).alias("exclusion_reason"),
    )


def assign_offers(tables: Mapping[str, DataFrame], *, as_of: dt.date, seed: int = 42) -> DataFrame:
    """One offer assignment per eligible candidate, in the ``client_offers`` shape.

    Valid for 7 to 120 days from the planned send date; the recommended
    channel is kept on an 80% draw, else another is drawn; ``sent_at`` is null
    while the assignment is only prepared.
    """
    aud = candidate_audience(tables, as_of=as_of, seed=seed).where(F.col("is_eligible"))
    key = (F.col("audience_id"),)
    status = pick(ASSIGNMENT_STATUSES, uniform_draw(seed, "status", *key))
    channel = F.when(uniform_draw(seed, "keep_channel", *key) < 0.8, F.col("recommended_channel")).otherwise(
        pick(CHANNELS, uniform_draw(seed, "other_channel", *key))
    )
    sent_at = F.timestamp_add(
        "SECOND", F.floor(uniform_draw(seed, "sent_at", *key) * 86400 * 3).cast("long"), F.col("planned_send_date").cast("timestamp_ntz")
    )
    return aud.select(
        F.col("audience_id").alias("client_offer_id"),
        "client_id",
        "offer_id",
        "campaign_id",
        F.col("planned_send_date").alias("assigned_date"),
        F.col("propensity_score").alias("score"),
        status.alias("offer_status"),
        channel.alias("channel"),
        F.when(status != "prepared", sent_at).alias("sent_at"),
        F.date_add("planned_send_date", (F.floor(uniform_draw(seed, "valid", *key) * 114) + 7).cast("int")).alias("valid_until"),
    )
