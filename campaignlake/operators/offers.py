"""Choosing offers. The offer catalogue is a fixed-size dimension (hundreds of
rows), so the best-offer tables are tiny and are broadcast to client-sized
sides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.operators.latest import best_per_key

def limit_then_rate() -> tuple[Column, ...]:
    """Order of the "best" offer: largest limit, then cheapest rate, then lowest id."""
    return (
        F.col("limit_amount").desc_nulls_last(),
        F.col("interest_rate").asc_nulls_first(),
        F.col("offer_id").asc_nulls_first(),
    )


def active_offers_by_type(offers: DataFrame, products: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """Active offers with their product's ``product_type`` (the product's own flag is not checked)."""
    prods = products.select("product_id", "product_type")
    if types is not None:
        prods = prods.where(F.col("product_type").isin(list(types)))
    return offers.where(F.col("is_active")).join(prods, "product_id")


def best_offer_per_type(
    offers: DataFrame, products: DataFrame, types: Sequence[str] | None = None, order: Sequence[Column] | None = None
) -> DataFrame:
    """One active offer per ``product_type``: the first by ``order`` (default ``limit_then_rate``)."""
    return best_per_key(active_offers_by_type(offers, products, types), ["product_type"], order or limit_then_rate())
