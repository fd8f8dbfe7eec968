"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``): the smallest node that links lead to.

    Each round takes the smallest root among neighbours, then the root of
    that root, so that long chains shrink by half. Sums over neighbours begin
    before the shuffle, which spares nodes with very many links.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")), "roots")
    while True:
        near = both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, roots.node == near.a).select("node", F.col("root").alias("was"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        moved = stored(lower.join(above, "root").select("node", "was", F.least("root", "above").alias("root")), "roots")
        roots = moved.select("node", "root")
        if moved.where("root < was").isEmpty():
            return roots
