"""Whitening against a plain eigendecomposition, and toxicity scores on held-out texts. All rows are made up here."""

import numpy as np
import pytest

from campaignlake.llm.toxicity import fit_toxicity, toxicity
from campaignlake.llm.whitening import fit_whitening, identity_error, leading_components, whiten


@pytest.mark.parametrize("shape", ["plain", "equal", "flat", "steep", "none"])
@pytest.mark.parametrize("size", [1, 2, 9, 70])
def test_components_are_the_leading_eigenvectors(shape, size):
    rows = np.random.default_rng(size).normal(size=(300, size)) * np.linspace(1, 3, size)
    if shape == "equal":
        rows = np.vstack([np.eye(size), -np.eye(size)])
    elif shape == "flat":
        rows[:, : size // 2] = 0
    elif shape == "steep":
        rows *= np.exp(-np.arange(size) / 3.0)
    elif shape == "none":
        rows[:] = 0
    matrix = rows.T @ rows / len(rows)
    values, vectors = leading_components(matrix, 32)
    want = np.linalg.eigvalsh(matrix)[::-1][:32]
    assert np.allclose(values, want[: len(values)], rtol=0, atol=1e-13 * want[0]) and (want[len(values) :] <= 1e-11 * want[0]).all()
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * want[0])


def test_whitened_vectors(spark):
    pick = np.random.default_rng(4)
    rows = [(i, [float(np.float32(x)) for x in pick.normal(3, np.arange(1, 6))], "a") for i in range(400)]
    usable = [*rows, rows[0], (None, [1.0, 2.0], None), (7, [], "b")]
    odd = [(500, None, ""), (501, [1.0, None], ""), (502, [float("nan")], ""), (503, [float("inf"), 1.0], "")]
    table = spark.createDataFrame(usable + odd, "vec_id long, embedding array<float>, row string").repartition(5)
    fitted = fit_whitening(table.select("embedding"), most=3)
    found = whiten(table, fitted).select("row.vec_id", "row.row", "whitened", "deviation").collect()
    x = np.array([np.floor(64 * np.array([*v, *[0.0] * (5 - len(v))])) for _, v, _ in usable]).astype(int)
    away = len(x) * x - x.sum(axis=0)
    values, vectors = np.linalg.eigh((away / len(x)).T @ (away / len(x)) / len(x))
    white = np.abs(away / len(x) @ vectors[:, :-4:-1] / np.sqrt(values[:-4:-1]))
    want = sorted((int(d), *w.round(6)) for d, w in zip((away**2).sum(axis=1), white, strict=True))
    assert np.allclose(sorted((r.deviation, *np.abs(r.whitened).round(6)) for r in found), want, atol=2e-6)
    assert sorted(str((r.vec_id, r.row)) for r in found) == sorted(str((i, s)) for i, _, s in usable)
    assert identity_error(table.select("embedding"), fitted) < 1e-12
    for few in (table.limit(0), table.where("vec_id > 499")):
        assert whiten(few, fit_whitening(few.select("embedding"))).count() == 0
    with pytest.raises(ValueError, match="too large"):
        fit_whitening(spark.createDataFrame([([1e30],)], "embedding array<double>"))


def test_toxic_texts_score_higher(spark, documents):
    pick = np.random.default_rng(5)
    plain = ["".join(pick.choice(list("aeioulmnrst"), 5)) for _ in range(200)]
    texts = [" ".join([*pick.choice(plain, 60), *(["Vrakker" if i % 8 else "ÉZZOK"] if i % 4 == 0 else [])]) for i in range(800)]
    docs = documents([*enumerate(texts), (900, None), (901, ""), (902, "漢" * 3000), (None, texts[0]), (0, texts[0])])
    labels = spark.createDataFrame([*((i, int(i % 4 == 0)) for i in range(600)), (5000, 1), (900, None), (None, 1)], "doc_id long, toxic int")
    scores = {r.doc_id: r.p for r in docs.select("doc_id", toxicity(docs, *fit_toxicity(docs, labels)).alias("p")).collect()}
    assert min(scores[i] for i in range(600, 800, 4)) > 0.5 > max(scores[i] for i in range(600, 800) if i % 4)
    assert all(0 <= p < 0.5 for i, p in scores.items() if i in (900, 901, 902))
    for kind in (0, 1):
        weights, start = fit_toxicity(docs, labels.where(f"toxic = {kind}"))
        assert not weights.any() and (start > 0) == kind
    assert docs.limit(0).select(toxicity(docs, *fit_toxicity(docs.limit(0), labels))).count() == 0
