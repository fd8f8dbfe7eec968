"""Scoring texts for toxicity by their character n-grams.

A linear classifier whose features are the n-grams that a text holds, each
scaled by its naive Bayes log-count ratio: how much commoner it is in toxic
texts than in others. So the fit starts from what the counts say and only has
to weigh n-grams that come together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.llm.storage import stored

#: Characters in an n-gram, buckets that n-grams are hashed to, and those of them that the classifier weighs.
GRAM, BUCKETS, FEATURES = 5, 1 << 18, 1 << 11
#: Documents that every bucket seems to be in besides those counted, toxic as often as all are.
SMOOTHING = 10.0


def gram_buckets(text: str | None) -> np.ndarray:
    """The different buckets of a text's character n-grams, ascending. Case is ignored, and a blank stands at each end."""
    characters = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    grams = np.zeros(max(0, len(characters) - GRAM + 1), np.uint64)
    for i in range(GRAM):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + characters[i : i + len(grams)]
    held = np.zeros(BUCKETS, bool)
    held[(grams * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(46)] = True
    return np.flatnonzero(held)


def count_ratios(counts: np.ndarray, toxic: int, other: int) -> np.ndarray:
    """The log-count ratio of each bucket, 0 for all but the ``FEATURES`` that tell toxic texts apart most surely.

    ``counts`` has a row of document counts for other texts and one for toxic ones.
    """
    share, total = toxic / (toxic + other), counts.sum(axis=0)
    smooth = counts + SMOOTHING * np.array([[1 - share], [share]])
    ratios = np.log(smooth[1] / share) - np.log(smooth[0] / (1 - share))
    certain = np.abs(counts[1] - total * share) / np.sqrt(total * share * (1 - share) + 1)
    ratios[np.argsort(-certain, kind="stable")[FEATURES:]] = 0
    return ratios


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> tuple[np.ndarray, float]:
    """A weight for each bucket, and the score of an empty text, learnt from ``labels`` (``doc_id, toxic``).

    At most ``most_labelled`` labelled documents are used, chosen by hash of
    their id. Labels that are null or of unknown documents are ignored. With
    labels of one kind only, or none, the score is that kind's for all texts.
    """
    sample = labels.where("doc_id is not null and toxic in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_labelled)
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", F.col("toxic").cast("int").alias("toxic"))), "doc_id")
    found = F.udf(lambda text: gram_buckets(text).tolist(), "array<int>")
    known = stored(chosen.select("toxic", found("text").alias("buckets")), "labelled_grams")
    kinds = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(kinds) < 2:
        return np.zeros(BUCKETS), 5.0 if 1 in kinds else -5.0
    held = known.select("toxic", F.explode("buckets").alias("bucket")).groupBy("toxic", "bucket").count().toPandas()
    counts = np.zeros((2, BUCKETS))
    counts[held.toxic, held.bucket] = held["count"]
    ratios = count_ratios(counts, kinds[1], kinds[0])
    places = np.flatnonzero(ratios)
    shared = docs.sparkSession.sparkContext.broadcast((places, ratios[places]))

    def scaled(buckets: list[int]) -> SparseVector:
        weighed, ratio = shared.value
        features = np.flatnonzero(np.isin(weighed, buckets, assume_unique=True))
        return SparseVector(len(weighed), features, ratio[features])

    vectors = known.select("toxic", F.udf(scaled, VectorUDT())("buckets").alias("features"))
    fitted = LogisticRegression(labelCol="toxic", regParam=0.001, maxIter=60, standardization=False).fit(stored(vectors, "toxic_features"))
    weights = np.zeros(BUCKETS)
    weights[places] = fitted.coefficients.toArray() * ratios[places]
    return weights, fitted.intercept


def toxicity(docs: DataFrame, weights: np.ndarray, start: float) -> Column:
    """How likely the column ``text`` of ``docs`` is toxic, from 0 to 1. A null text is an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            scores = np.array([start + shared.value[gram_buckets(t)].sum() for t in texts])
            yield pd.Series(1 / (1 + np.exp(-np.clip(scores, -500, 500))))

    return judge("text")
