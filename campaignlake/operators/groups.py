"""Grouping records that share values, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.sources.io import checkpointed


def linked_groups(links: DataFrame) -> DataFrame:
    """``member, first`` for every member of ``links`` (``member, value``) that shares a value with another one.

    Members with a common value are in one group, and so are those that such
    pairs chain together; ``first`` is a group's smallest member. A value is a
    node of its own, so a value that very many members share costs one row
    for each, not one for each pair. In every round a member takes the
    smallest ``first`` among its values, then that member's own ``first``,
    which shortens long chains by half.
    """
    held = links.distinct()
    shared = held.groupBy("value").agg(F.min("member").alias("low"), F.max("member").alias("high")).where("low < high")
    held = checkpointed(held.join(shared.select("value"), "value"))
    firsts = held.select("member").distinct().select("member", F.col("member").alias("first"))
    while True:
        of_value = held.join(firsts, "member").groupBy("value").agg(F.min("first").alias("first"))
        near = held.join(of_value, "value").groupBy("member").agg(F.min("first").alias("near"))
        lower = checkpointed(firsts.join(near, "member"))
        onward = lower.select(F.col("member").alias("near"), F.col("near").alias("onward"))
        moved = checkpointed(lower.join(onward, "near").select("member", F.col("first").alias("was"), F.least("near", "onward").alias("first")))
        firsts = moved.select("member", "first")
        if moved.where("first < was").isEmpty():
            return firsts
