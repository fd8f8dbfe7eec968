"""What clients were and did around an offer: their segment at the time, and their use of the app before and after."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlake.functions import safe_ratio


def conversion_by_past_segment(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Offer acceptance per segment, each client counted in the segment held on the day of the assignment.

    Assignments are sorted in among the client's segment records, and each
    takes the last record before it: the newest one dated up to that day, of
    equal ones that with the highest id. Undated records are the oldest.
    ``segment_name`` is ``unclassified`` where there is no such record, it
    names no segment, or the assignment has no date.
    """
    held = tables["client_segments"].select(
        "client_id", F.to_date("updated_at").alias("day"), F.lit(0).alias("kind"), "updated_at", "segment_id",
        F.struct("segment_name").alias("segment"), F.lit(None).cast("string").alias("offer_status"),
    )
    assigned = tables["client_offers"].select(
        "client_id", F.col("assigned_date").alias("day"), F.lit(1).alias("kind"), F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.lit(None).cast("long").alias("segment_id"), F.lit(None).cast(held.schema["segment"].dataType).alias("segment"), "offer_status",
    )
    so_far = Window.partitionBy("client_id").orderBy("day", "kind", "updated_at", "segment_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = held.union(assigned).withColumn("segment", F.last("segment", ignorenulls=True).over(so_far)).where("kind = 1")
    name = F.coalesce(F.when(F.col("day").isNotNull(), F.col("segment.segment_name")), F.lit("unclassified"))
    counts = placed.groupBy(name.alias("segment_name")).agg(
        F.count("*").alias("assignments"), F.count_if(F.coalesce(F.col("offer_status") == "accepted", F.lit(False))).alias("accepted")
    )
    return counts.withColumn("acceptance_rate", safe_ratio(F.col("accepted"), F.col("assignments")))


def events_up_to(events: DataFrame, moments: DataFrame) -> DataFrame:
    """``moments`` (``client_id, time, late`` and more) with ``events``, how many events the client had until then.

    ``events`` has ``client_id, time``. Events at the very moment count only
    if ``late`` is 1. Counts run within a client's day and over the client's
    days, so that no task gets all events of a busy client.
    """
    names = [c for c in moments.columns if c not in ("client_id", "time")]
    kinds = {c: moments.schema[c].dataType for c in names}
    # At the same time, early moments come before events, and late ones after them.
    order = F.when(F.col("event") == 1, 1).otherwise(2 * F.col("late"))
    both = (
        events.select("client_id", "time", F.lit(1).alias("event"), *[F.lit(None).cast(kinds[c]).alias(c) for c in names])
        .union(moments.select("client_id", "time", F.lit(0).alias("event"), *names))
        .withColumn("day", F.to_date("time"))
    )
    days = both.groupBy("client_id", "day").agg(F.sum("event").alias("in_day"))
    earlier = Window.partitionBy("client_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("client_id", "day", F.coalesce(F.sum("in_day").over(earlier), F.lit(0)).alias("on_earlier_days"))
    within = Window.partitionBy("client_id", "day").orderBy("time", order).rowsBetween(Window.unboundedPreceding, 0)
    counted = both.withColumn("so_far", F.sum("event").over(within)).where("event = 0")
    return counted.join(days, ["client_id", "day"]).select("client_id", "time", *names, (F.col("on_earlier_days") + F.col("so_far")).alias("events"))


def campaign_app_response(tables: Mapping[str, DataFrame], *, days: int = 7) -> DataFrame:
    """App events of clients in the ``days`` before and after a delivered mailing, per campaign.

    An assignment's first delivery counts. The moment of delivery itself is in
    neither window. An event counts for every delivery whose window holds it.
    """
    delivered = tables["mailing_events"].where("event_type = 'delivered' and event_time is not null")
    first = delivered.groupBy("client_offer_id").agg(F.min("event_time").alias("at"))
    offers = tables["client_offers"].select("client_offer_id", "client_id", "campaign_id").join(first, "client_offer_id")
    clicks = tables["app_clickstream"].where("event_time is not null").select("app_event_id", "client_id", F.col("event_time").alias("time")).distinct()
    clicks = clicks.join(offers.select("client_id").distinct(), "client_id", "left_semi")

    def moment(shift: int, late: int, before: int, after: int):
        time = F.timestamp_add("DAY", F.lit(shift), F.col("at"))
        return F.struct(time.alias("time"), F.lit(late).alias("late"), F.lit(before).alias("before"), F.lit(after).alias("after"))

    ends = F.array(moment(-days, 0, -1, 0), moment(0, 0, 1, 0), moment(0, 1, 0, -1), moment(days, 1, 0, 1))
    moments = offers.select("client_id", "client_offer_id", "campaign_id", F.explode(ends).alias("m")).select("client_id", "client_offer_id", "campaign_id", "m.*")
    per_offer = events_up_to(clicks, moments).groupBy("client_offer_id", "campaign_id").agg(
        F.sum(F.col("before") * F.col("events")).alias("before"), F.sum(F.col("after") * F.col("events")).alias("after")
    )
    per_campaign = per_offer.groupBy("campaign_id").agg(
        F.count("*").alias("delivered_offers"), F.sum("before").alias("events_before"), F.sum("after").alias("events_after"),
        F.count_if(F.col("after") > 0).alias("responding_offers"),
    )
    counts = ["delivered_offers", "events_before", "events_after", "responding_offers"]
    found = tables["campaigns"].select("campaign_id").join(per_campaign, "campaign_id", "left").fillna(0, counts)
    return found.withColumn("response_rate", safe_ratio(F.col("responding_offers"), F.col("delivered_offers")))
