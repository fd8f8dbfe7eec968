"""Column expressions shared by the marts: tiers, windows, safe ratios, parsing."""

from campaignlake.functions.columns import (
    days_ago,
    draw_between,
    iso_timestamp,
    pick,
    safe_ratio,
    tier,
    uniform_draw,
)

__all__ = ["days_ago", "draw_between", "iso_timestamp", "pick", "safe_ratio", "tier", "uniform_draw"]
