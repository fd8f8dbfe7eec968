"""Mixing a corpus to target weights when documents belong to domains only in part.

A classifier trained on labelled documents gives each document's posterior
over the domains. Projected gradient descent then fits one nonnegative rate
per document, so that the expected tokens of each domain match its target
while rates stay as near to 1 as they can.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.llm.storage import releasing, stored
from campaignlake.llm.token_counts import token_count

FEATURES = 1 << 15
BREAKS = bytes.maketrans(b".,;:!?", b"      ")
#: The fit ends after so many steps, or once all domains are this close to their targets, as a share of their tokens.
MOST_STEPS, CLOSE = 30, 1e-3


def word_buckets(text: str | None) -> np.ndarray:
    """The bucket of each different word of a text; null has none."""
    words = set((text or "").lower().encode().translate(BREAKS).split())
    return np.fromiter(map(crc32, words), np.uint32, len(words)) % FEATURES


def word_features(text: str | None) -> SparseVector:
    """How many different words of a text fall into each bucket."""
    found, times = np.unique(word_buckets(text), return_counts=True)
    return SparseVector(FEATURES, found.tolist(), times.astype(float).tolist())


def fit_domains(docs: DataFrame, labelled: DataFrame, most_labelled: int = 20_000) -> LogisticRegressionModel | None:
    """A classifier for ``labelled`` (``doc_id, domain`` from 0), from at most ``most_labelled`` rows chosen by hash.

    None if fewer than two domains have labelled documents.
    """
    features = F.udf(word_features, VectorUDT())
    sample = labelled.where("doc_id is not null and domain is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(most_labelled)
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "domain")), "doc_id")
    known = stored(chosen.select("domain", features("text").alias("features")), "labelled_features")
    if known.select("domain").distinct().count() < 2:
        return None
    return LogisticRegression(labelCol="domain", family="multinomial", regParam=0.003, maxIter=40, standardization=False).fit(known)


def posterior(docs: DataFrame, model: LogisticRegressionModel | None, domains: int) -> Column:
    """The share of the column ``text`` in each domain, in whole thousandths; without a model all texts are in the first."""
    if model is None:
        return F.array(*[F.lit(float(k == 0)) for k in range(domains)])
    fitted = model.coefficientMatrix.toArray().T.astype(np.float32), model.interceptVector.toArray()
    shared = docs.sparkSession.sparkContext.broadcast(fitted)

    @F.pandas_udf("array<double>")
    @releasing
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, start = shared.value
        for texts in batches:
            scores = np.array([start + weights[word_buckets(t)].sum(axis=0) for t in texts]).reshape(-1, len(start))
            odds = np.zeros((len(texts), domains))
            odds[:, : len(start)] = np.exp(scores - scores.max(axis=1, keepdims=True))
            yield pd.Series(list((odds / odds.sum(axis=1, keepdims=True)).round(3)))

    return judge("text")


def rate(steps: Sequence[Sequence[float]]) -> Column:
    """The rate of a document with the column ``posterior``: from 1, every step of the descent moves it and cuts it off at 0."""
    if not steps:
        return F.lit(1.0)

    def move(found: Column, step: Column) -> Column:
        along = sum((F.get("posterior", F.lit(k)) * F.get(step, F.lit(k)) for k in range(len(steps[0]))), F.lit(0.0))
        return F.greatest(F.lit(0.0), found - along)

    return F.aggregate(F.array(*[F.array(*map(F.lit, step)) for step in steps]), F.lit(1.0), move)


def fit_steps(shares: DataFrame, weights: Sequence[float], repeat: bool = True) -> list[list[float]]:
    """Projected gradient descent for ``shares`` (``posterior, n_tokens``).

    It minimises the squared distance of the domains' expected tokens from
    their targets, measured by the inverse of ``overlap``, the tokens that
    each two domains share. In this measure a step of length 1 never
    overshoots, and the first one meets all targets unless it cuts rates off
    at 0. Of the domains that have tokens, the one of the largest weight keeps
    them, and the others get their share beside it. Unless ``repeat``, that is
    at most what they have. One row of sums comes to the driver in each step.
    """
    domains = range(len(weights))
    share = [F.get("posterior", F.lit(k)) if weights[k] else F.lit(0.0) for k in domains]

    def sums(parts: list[Column]) -> np.ndarray:
        return np.array(shares.agg(*[F.coalesce(F.sum(F.col("n_tokens") * part), F.lit(0.0)) for part in parts]).first())

    overlap = sums([share[j] * share[k] for j in domains for k in domains]).reshape(len(weights), -1)
    there = sums(share)
    reachable = np.where(there > 0, weights, 0.0)
    main = int(np.argmax(reachable))
    targets = reachable / (reachable[main] or 1) * there[main]
    if not repeat:
        targets = np.minimum(there, targets)
    least = CLOSE * np.maximum(there, 1)
    steps: list[list[float]] = []
    before, now = np.full(len(weights), np.inf), there
    while len(steps) < MOST_STEPS and (np.abs(now - targets) > least).any() and (np.abs(now - before) > least / 10).any():
        steps.append((np.linalg.pinv(overlap, hermitian=True) @ (now - targets)).tolist())
        before, now = now, sums([rate(steps) * part for part in share])
    return steps


def unwanted(weights: Sequence[float]) -> Column:
    """Whether a document with the column ``posterior`` more likely belongs to domains of weight 0 than to others."""
    return sum((F.get("posterior", F.lit(k)) for k, weight in enumerate(weights) if not weight), F.lit(0.0)) > 0.5


def mix_domains(docs: DataFrame, labelled: DataFrame, weights: Sequence[float], tokenizer: str, repeat: bool = True) -> DataFrame:
    """How often to use each row of ``docs`` so that domains stand in the ratio of ``weights``.

    ``labelled`` has ``doc_id, domain`` for some documents, domains counted
    from 0. Returns ``doc`` (the row), ``posterior, rate`` and ``copies``: the
    whole part of the rate, and one more with the chance of the rest, decided
    by a hash of the row. Repeated rows and null ids get rates like any
    others; null and empty texts have no tokens and the classifier's prior.
    Without labels of two domains all rates are 1. A scarce domain gets rates
    above 1; with ``repeat`` off, for uses that take no document twice, it
    keeps what it has instead. Documents that most likely belong to a domain of
    weight 0 have the rate 0, and don't count for the others.
    """
    model = fit_domains(docs, labelled)
    whole = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        posterior(docs, model, len(weights)).alias("posterior"),
        token_count(docs.sparkSession, "text", tokenizer).alias("n_tokens"),
        (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / F.lit(float(1 << 40))).alias("chance"),
    )
    judged = stored(whole, "judged_documents")
    # Documents of equal posteriors have equal rates, so the fit needs only the sum of their tokens.
    shares = stored(judged.groupBy("posterior").agg(F.sum("n_tokens").alias("n_tokens")), "domain_shares")
    out = unwanted(weights) if model else F.lit(False)
    fitted = rate(fit_steps(shares.where(~out), weights, repeat))
    rated = judged.select("doc", "posterior", F.when(out, 0.0).otherwise(fitted).alias("rate"), "chance")
    return rated.select("doc", "posterior", "rate", F.floor(F.col("rate") + F.col("chance")).alias("copies"))
