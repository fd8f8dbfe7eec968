"""Telling usable texts from junk: counting rules, then likeness to trusted texts.

The likeness is the mean log-likelihood ratio of a text's hashed byte n-grams
between two multinomials, one of trusted documents and one of the whole corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.llm.storage import releasing

BLANKS = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
GRAM, BUCKETS = 4, 1 << 16
#: Partial counts that reach the driver, however many partitions the corpus has.
PARTIAL_COUNTS = 16


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a window of three words found at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text; null has none."""
    data = (text or "").encode()
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    blanks = len(data) - len(data.translate(None, BLANKS))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return len(words), len(text or "") - blanks, symbols, len(lines) - len(set(lines)), repeated_words(words)


def gram_buckets(text: str | None) -> np.ndarray:
    """The bucket of each byte n-gram of a text."""
    data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    if len(data) < GRAM:
        return np.zeros(0, np.uint32)
    grams = np.zeros(len(data) - GRAM + 1, np.uint32)
    for i in range(GRAM):
        grams |= data[i : len(grams) + i] << np.uint32(8 * i)
    return (grams * np.uint32(2654435761)) >> np.uint32(16)


def trusted_ids(labels: DataFrame, most: int) -> np.ndarray:
    """Up to ``most`` ids of documents labelled good and harmless, chosen by hash."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    return np.array([r.doc_id for r in good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).collect()], np.int64)


def gram_weights(docs: DataFrame, labels: DataFrame, most_trusted: int = 50_000) -> np.ndarray:
    """The log ratio of each bucket's share in trusted documents to its share in all of ``docs``.

    The trusted documents are a sample of at most ``most_trusted`` labelled
    rows; the corpus side counts every document. Without trusted documents
    all weights are 0, so that no text is judged by likeness.
    """
    trusted = pa.array(trusted_ids(labels, most_trusted))

    @releasing
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            good = pc.is_in(batch.column(0), value_set=trusted).to_pylist()
            waiting: list[list[np.ndarray]] = [[], []]
            for text, is_good in zip(batch.column(1), good, strict=True):
                waiting[is_good].append(gram_buckets(text.as_py()))
                if sum(map(len, waiting[is_good][-64:])) > BUCKETS or len(waiting[is_good]) >= 64:
                    counts[int(is_good)] += np.bincount(np.concatenate(waiting[is_good]), minlength=BUCKETS)
                    waiting[is_good] = []
            for is_good, rest in enumerate(waiting):
                if rest:
                    counts[is_good] += np.bincount(np.concatenate(rest), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], ["counts"])

    @releasing
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * BUCKETS, np.int64)
        for batch in batches:
            for counts in batch.column(0):
                total += np.frombuffer(counts.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    parts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "counts binary")
    rows = parts.repartition(PARTIAL_COUNTS).mapInArrow(add, "counts binary").collect()
    other, good = sum((np.frombuffer(r.counts, np.int64) for r in rows), np.zeros(2 * BUCKETS, np.int64)).reshape(2, BUCKETS)
    if not good.any():
        return np.zeros(BUCKETS, np.float32)
    share = [(c + 0.5) / (c.sum() + 0.5 * BUCKETS) for c in (good, good + other)]
    return np.log(share[0] / share[1]).astype(np.float32)


def text_verdict(docs: DataFrame, labels: DataFrame, least: float = -0.5, most_trusted: int = 50_000) -> Column:
    """A verdict on the column ``text`` of ``docs``, as a struct.

    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` are counts
    over the whole text. ``base_failed`` holds for texts of under 50 words and
    those with more than half their words in repeated windows of three.
    ``likeness`` is the mean weight of the text's byte n-grams, see
    ``gram_weights``, and thus free of its length. ``kept`` needs a passed
    base and a likeness of at least ``least``. A null or empty text has no
    words and fails.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gram_weights(docs, labels, most_trusted))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.pandas_udf(", ".join(f"{n} long" for n in names) + ", likeness double, base_failed boolean, kept boolean")
    @releasing
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights = shared.value
        for texts in batches:
            rows = [(*text_counts(t), float(weights[b].mean()) if len(b := gram_buckets(t)) else 0.0) for t in texts]
            found = pd.DataFrame(rows, columns=[*names, "likeness"])
            found["base_failed"] = (found.n_words < 50) | (100 * found.n_repeat_words > 50 * found.n_words)
            found["kept"] = ~found.base_failed & (found.likeness >= least)
            yield found

    return judge("text")
