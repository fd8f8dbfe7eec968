"""Offer acceptance model: who is likely to accept an open assignment.

Training rows are decided assignments (accepted or rejected); the label is
acceptance. Features are the client's activity measures, the assignment's own
score, its channel and the offer's product type, and the client's *other*
decided responses (the row's own outcome is subtracted, so the label never
leaks into its features). A Spark ML pipeline (one-hot encoding, scaling,
logistic regression) is fitted distributedly and scores the open
assignments (prepared, sent, delivered, opened).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.operators.joins import bounded_broadcast
from campaignlake.operators.activity import client_activity_features
from campaignlake.sources.io import checkpointed

OPEN_STATUSES = ("prepared", "sent", "delivered", "opened")
DECIDED_STATUSES = ("accepted", "rejected")
NUMERIC = (
    "turnover_90d",
    "turnover_180d",
    "active_products_count",
    "avg_balance",
    "app_events_30d",
    "app_events_90d",
    "other_accepted",
    "other_rejected",
    "score",
)
CATEGORICAL = ("channel", "product_type")


def assignment_features(tables: Mapping[str, DataFrame], *, as_of: dt.date) -> DataFrame:
    """One feature row per assignment, with ``label`` (1 accepted, 0 rejected, null open)."""
    feats = client_activity_features(tables, as_of)
    types = bounded_broadcast(
        tables["offers"].select("offer_id", "product_id").join(tables["products"].select("product_id", "product_type"), "product_id"),
        tables["offers"],
        tables["products"],
    )
    status = F.col("offer_status")
    rows = (
        tables["client_offers"]
        .select("client_offer_id", "client_id", "offer_id", "offer_status", "channel", "score")
        .join(types.select("offer_id", "product_type"), "offer_id", "left")
        .join(feats, "client_id", "left")
    )
    own_acc = F.when(status == "accepted", 1).otherwise(0)
    own_rej = F.when(status == "rejected", 1).otherwise(0)
    return rows.select(
        "client_offer_id",
        "client_id",
        "offer_id",
        "offer_status",
        F.coalesce("channel", F.lit("unknown")).alias("channel"),
        F.coalesce("product_type", F.lit("unknown")).alias("product_type"),
        *[F.coalesce(c, F.lit(0.0)).cast("double").alias(c) for c in NUMERIC[:6]],
        (F.coalesce("accepted_offers_count", F.lit(0)) - own_acc).cast("double").alias("other_accepted"),
        (F.coalesce("rejected_offers_count", F.lit(0)) - own_rej).cast("double").alias("other_rejected"),
        F.coalesce("score", F.lit(0.0)).cast("double").alias("score"),
        F.when(status == "accepted", 1.0).when(status == "rejected", 0.0).alias("label"),
    )


def acceptance_pipeline(reg_param: float = 0.01) -> Pipeline:
    """Encoding, scaling and logistic regression as one Spark ML pipeline."""
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    num = VectorAssembler(inputCols=list(NUMERIC), outputCol="num_raw")
    scale = StandardScaler(inputCol="num_raw", outputCol="num", withMean=True, withStd=True)
    assemble = VectorAssembler(inputCols=["num"] + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100)
    return Pipeline(stages=[*idx, enc, num, scale, assemble, lr])


def fit_acceptance_model(features: DataFrame) -> PipelineModel:
    """Fit on decided assignments."""
    return acceptance_pipeline().fit(features.where(F.col("label").isNotNull()))


def score_assignments(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``client_offer_id, client_id, offer_id, offer_status, acceptance_probability`` per row."""
    return model.transform(features).select(
        "client_offer_id",
        "client_id",
        "offer_id",
        "offer_status",
        vector_to_array("probability")[1].alias("acceptance_probability"),
    )


def offer_acceptance_model(tables: Mapping[str, DataFrame], *, as_of: dt.date) -> DataFrame:
    """Acceptance probability of every open assignment, from a model fitted on decided ones.

    The feature table is checkpointed (written to the shared checkpoint folder)
    once, because fitting makes many passes over it; each pass then reads the
    stored rows instead of re-running the feature joins.
    """
    feats = checkpointed(assignment_features(tables, as_of=as_of))
    model = fit_acceptance_model(feats)
    return score_assignments(model, feats.where(F.col("offer_status").isin(list(OPEN_STATUSES))))
