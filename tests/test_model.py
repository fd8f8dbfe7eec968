"""The acceptance model ranks held-out decided assignments better than chance."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from campaignlake import AS_OF
from campaignlake.plans import model
from campaignlake.sources import Tables


def test_scores_every_open_assignment(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    scored = model.offer_acceptance_model(t, as_of=AS_OF)
    open_rows = t["client_offers"].where(F.col("offer_status").isin(list(model.OPEN_STATUSES))).count()
    assert scored.count() == open_rows
    assert scored.where((F.col("acceptance_probability") < 0) | (F.col("acceptance_probability") > 1)).count() == 0


def test_learns_a_planted_signal(spark):
    # Made-up assignments: accepted ones come from clients with a high assignment score.
    rows = []
    for i in range(2000):
        accepted = i % 2 == 0
        rows.append((i, i, 1, "accepted" if accepted else "rejected", "sms", (0.8 if accepted else 0.2) + (i % 7) * 0.02))
    df = spark.createDataFrame(rows, "client_offer_id long, client_id long, offer_id long, offer_status string, channel string, score double")
    feats = df.select(
        "client_offer_id", "client_id", "offer_id", "offer_status", "channel", F.lit("credit_card").alias("product_type"),
        *[F.lit(0.0).alias(c) for c in model.NUMERIC if c != "score"], "score",
        F.when(F.col("offer_status") == "accepted", 1.0).otherwise(0.0).alias("label"),
    )
    train, test = feats.randomSplit([0.7, 0.3], seed=7)
    fitted = model.fit_acceptance_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(fitted.transform(test))
    assert auc > 0.95
