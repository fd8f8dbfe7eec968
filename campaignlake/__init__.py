"""Retail-bank marketing analytics on Spark.

Audience scoring, client profiles, channel and offer recommendations, mailing
plans, campaign funnels, data-quality gates and run-history analytics, each
written as a DataFrame function over the bank source tables.
"""

import datetime as _dt

AS_OF = _dt.date(2027, 1, 1)
"""Default business date: the day after the last full day of activity."""

__all__ = ["AS_OF"]
