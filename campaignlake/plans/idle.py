"""Idle forecast: which active clients will stop using the bank soon.

A client is idle in a period if it has neither a transaction, whatever its
status, on any of its holdings nor an app event there. The forecast learns
from earlier cut-off dates: what was known of each client then, and whether
the period after it was idle. Nothing dated ``as_of`` or later is read.

Activity is counted in days, not events. So repeated rows need no removal,
and a holding or client with a large share of all events is reduced to its
days before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.plans.base import active_clients
from campaignlake.sources.io import checkpointed

# Days of history that features look back over before a cut-off date.
WINDOWS = (30, 90, 180, 365, 730)

FORECAST_FROM = dt.date(2026, 11, 1)
"""Default date of the forecast: the last month's start with 60 days on record after it, to hold it against."""


def activity_days(tables: Mapping[str, DataFrame], before: dt.date) -> DataFrame:
    """``client_id, day``: the days before ``before`` on which each client was active, once each."""
    holding_days = (
        tables["account_transactions"]
        .where(F.col("transaction_date") < F.lit(before))
        .select("client_product_id", F.to_date("transaction_date").alias("day"))
        .distinct()
    )
    owners = tables["client_products"].select("client_product_id", "client_id").where(F.col("client_id").isNotNull())
    app_days = (
        tables["app_clickstream"]
        .where((F.col("event_time") < F.lit(before)) & F.col("client_id").isNotNull())
        .select("client_id", F.to_date("event_time").alias("day"))
    )
    return holding_days.join(owners, "client_product_id").select("client_id", "day").union(app_days).distinct()


def idle_features(tables: Mapping[str, DataFrame], *, as_of: dt.date, horizon: int = 60, periods: int = 3) -> DataFrame:
    """One row per active client and cut-off date, with what was known of the client then.

    Cut-offs are ``as_of`` and the starts of the ``periods`` periods of
    ``horizon`` days before it. ``days_<n>`` is the number of active days in
    the n days before the cut-off and ``days_since`` the time since the last
    one, at most the longest window. ``label`` is 1.0 if the period after the
    cut-off was idle, else 0.0, and null at ``as_of``. Clients that registered
    after a cut-off have no row for it.
    """
    age = F.datediff(F.lit(as_of), F.col("day"))  # 1 for the day before as_of
    measures = []
    for k in range(periods + 1):
        start = k * horizon
        before = age > start
        measures += [F.count_if(before & (age <= start + n)).alias(f"days_{n}_{k}") for n in WINDOWS]
        measures.append((F.min(F.when(before, age)) - start).alias(f"days_since_{k}"))
        measures.append(F.count_if((age <= start) & (age > start - horizon)).alias(f"after_{k}"))
    per_client = activity_days(tables, as_of).groupBy("client_id").agg(*measures)
    cutoffs = F.array(
        *[
            F.struct(
                F.date_sub(F.lit(as_of), k * horizon).alias("cutoff"),
                *[F.coalesce(f"days_{n}_{k}", F.lit(0)).cast("double").alias(f"days_{n}") for n in WINDOWS],
                F.least(F.coalesce(f"days_since_{k}", F.lit(WINDOWS[-1])), F.lit(WINDOWS[-1])).cast("double").alias("days_since"),
                (F.lit(None) if k == 0 else (F.coalesce(f"after_{k}", F.lit(0)) == 0)).cast("double").alias("label"),
            )
            for k in range(periods + 1)
        ]
    )
    # Repeated client rows may differ in their registration date; the earliest counts.
    clients = active_clients(tables, "registration_date").groupBy("client_id").agg(F.min("registration_date").alias("registered"))
    return (
        clients.join(per_client, "client_id", "left")
        .select("client_id", "registered", F.inline(cutoffs))
        .where(F.col("label").isNull() | F.col("registered").isNull() | (F.col("registered") <= F.col("cutoff")))
        .drop("registered")
    )


def client_idle_forecast(tables: Mapping[str, DataFrame], *, as_of: dt.date, horizon: int = 60) -> DataFrame:
    """``client_id, idle_probability``: each active client's chance to be idle for ``horizon`` days from ``as_of``.

    A logistic regression is fitted on earlier periods. If those hold only
    idle clients, or none, there is nothing to tell them apart by; the chance
    is then that of no active day at the client's rate over the longest window.
    """
    features = checkpointed(idle_features(tables, as_of=as_of, horizon=horizon))
    past, now = features.where(F.col("label").isNotNull()), features.where(F.col("label").isNull())
    if past.select("label").distinct().count() < 2:
        rate = (F.col(f"days_{WINDOWS[-1]}") + 0.5) / WINDOWS[-1]
        return now.select("client_id", F.exp(-rate * horizon).alias("idle_probability"))
    counts = [*[f"days_{n}" for n in WINDOWS], "days_since"]

    def logs(df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.log1p(c) for c in counts})

    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=counts, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01),
        ]
    ).fit(logs(past))
    return model.transform(logs(now)).select("client_id", vector_to_array("probability")[1].alias("idle_probability"))
