"""Grouping spelling variants: words of a corpus that are one edit apart, and the commoner form of each.

For every word, all ways to delete or replace one character are looked up in
Bloom filters of the vocabulary, one for each word length. Only the few that
the filters let through are joined with the vocabulary itself. A word with a
character more is found from its own side, by deleting that character.

Words are runs of Latin-1 letters and thus arrays of bytes, so that all edits
of many words are hashed at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.llm.storage import stored

#: What each byte of a text stands for: letters A to Z are lower-cased, and all but letters are blanks.
LETTERS = bytes(b if chr(b) in "abcdefghijklmnopqrstuvwxyz" or b >= 0xC0 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: Different words that a task counts before it passes them on, and words whose edits a task looks up.
REMEMBERED, IN_A_TASK = 200_000, 20_000
#: Bits of a filter for each word, how many of them a word sets in its block of 64, and edits looked up at once.
BITS, SET, PROBES = 16, 4, 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n`` for the runs of Latin-1 letters in the column ``text``, A to Z lower-cased; null texts have none."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            words = [w for w in counts if len(w) >= least_length]
            columns = [pa.array([w.decode("latin-1") for w in words], pa.string()), pa.array([counts[w] for w in words], pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                # Other characters become question marks, which are blanks here.
                counts.update((text.as_py() or "").encode("latin-1", "replace").translate(LETTERS).split())
                if len(counts) > REMEMBERED:
                    yield found()
                    counts.clear()
        yield found()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def as_bytes(words: pa.Array, length: int) -> np.ndarray:
    """A row of characters for each of ``words``, which all have ``length``."""
    return np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8).reshape(-1, length)


def weights(length: int) -> np.ndarray:
    """What the characters of a word are multiplied by in its hash, which is their sum."""
    return np.cumprod(np.full(length, _STEP, np.uint64))


def bits_of(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of a filter that each hash falls into, and the bits that it sets there."""
    mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    bits = np.zeros_like(mixed)
    for i in range(SET):
        bits |= np.uint64(1) << ((mixed >> np.uint64(6 * i)) & np.uint64(63))
    return ((mixed >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), bits


def by_length(words: pa.Array) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Every length among ``words``, with the places and characters of the words that have it."""
    lengths = np.asarray(pc.utf8_length(words))
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        yield length, places, as_bytes(words.take(pa.array(places)), length)


def vocabulary_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for each length of the column ``word``."""
    # A few blocks more keep small filters selective.
    blocks = {r.length: 16 + r["count"] * BITS // 64 for r in words.groupBy(F.length("word").alias("length")).count().collect()}

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, places, characters in by_length(batch.column(0)):
                block, bits = bits_of((characters * weights(length)).sum(axis=1, dtype=np.uint64), blocks[length])
                columns = np.full(len(places), length), block.view(np.int64), bits.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["length", "block", "bits"])

    filled = words.select("word").mapInArrow(fill, "length long, block long, bits long").groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toPandas()
    filters = {length: np.zeros(count, np.uint64) for length, count in blocks.items()}
    for length, rows in filled.groupby("length"):
        filters[length][rows.block.to_numpy()] = rows.bits.to_numpy().view(np.uint64)
    return filters


def passing_edits(words: np.ndarray, alphabet: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Places of ``words``, all of one length, and what an edit makes of them, for edits that ``filters`` let through.

    An edit deletes a character or replaces it by a greater one from ``alphabet``.
    """

    def passes(hashes: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        block, bits = bits_of(hashes, len(blocks))
        return blocks[block] & bits == bits

    count, length = words.shape
    weight = weights(length)
    terms = words * weight
    whole = terms.sum(axis=1, dtype=np.uint64)
    if length - 1 in filters:
        later = words[:, 1:] * weight[:-1]  # Characters after the deleted one move forward.
        before = np.cumsum(terms, axis=1) - terms
        after = np.zeros_like(terms)
        after[:, :-1] = np.cumsum(later[:, ::-1], axis=1)[:, ::-1]
        first = np.ones(words.shape, bool)
        first[:, 1:] = words[:, 1:] != words[:, :-1]  # Deleting either of two equal neighbours is the same edit.
        word, place = np.nonzero(first & passes(before + after, filters[length - 1]))
        yield word, [np.delete(words[w], p).tobytes().decode("latin-1") for w, p in zip(word, place, strict=True)]
    if length in filters:
        step = max(1, PROBES // (count * len(alphabet)))
        for low in range(0, length, step):
            old = words[:, low : low + step, None]
            word, place, new = np.nonzero(alphabet > old)
            change = (alphabet[new] - words[word, low + place]) * weight[low + place]
            passed = passes(whole[word] + change, filters[length])
            word, place, new = word[passed], low + place[passed], new[passed]
            edited = words[word]
            edited[np.arange(len(word)), place] = alphabet[new]
            yield word, [e.tobytes().decode("latin-1") for e in edited]


def near_words(words: DataFrame, most_bytes: int = 16 << 20) -> DataFrame:
    """``word, n, near, near_n`` for each two of ``words`` (``word, n``) that are one edit apart, once for either.

    Filters of at most about ``most_bytes`` are broadcast at a time: a larger
    vocabulary is looked up slice by slice.
    """
    total = words.count()
    slices = 1 + total * BITS // 8 // most_bytes
    spread = stored(words.repartition(1 + total // IN_A_TASK, "word"), "spread_words")
    characters = spread.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).where("c != ''").distinct()
    alphabet = np.array(sorted(ord(r.c) for r in characters.collect()), np.uint8)
    found = None
    for i in range(slices):
        held = spread.where(F.pmod(F.xxhash64("word"), F.lit(slices)) == i)
        shared = words.sparkSession.sparkContext.broadcast(vocabulary_filters(held))

        def look_up(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for length, places, characters in by_length(batch.column(0)):
                    step = max(1, PROBES // (length * max(1, len(alphabet))))
                    for low in range(0, len(places), step):
                        for word, edited in passing_edits(characters[low : low + step], alphabet, shared.value):
                            rows = batch.take(pa.array(places[low + word]))
                            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(edited, pa.string())], ["word", "n", "near"])

        passed = spread.select("word", "n").mapInArrow(look_up, "word string, n long, near string")
        exact = stored(passed.join(held.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n"), "near_words")
        found = exact if found is None else found.union(exact)
    return found.union(found.select("near", "near_n", "word", "n"))


def followed(forms: DataFrame) -> DataFrame:
    """``word, root`` for every row of ``forms`` (``word, form``): where forms lead to in the end.

    Every round doubles the steps taken. As forms are ever commoner, there are no circles.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2, most_bytes: int = 16 << 20) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the column ``text`` of ``docs``.

    Words are those of ``count_words``. Two are near if one inserted, deleted
    or replaced character makes them equal; ``n_near`` counts a word's near
    ones. Its ``form`` is the commonest of them, the smallest in code-point
    order if several are, provided it is at least ``ratio`` times as common;
    else null. ``root`` is where forms lead to in the end, or the word itself.
    An empty table, or one of null texts, has no words.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as common as its variant")
    words = stored(count_words(docs, least_length, least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best")
    near = near_words(words, most_bytes).groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = F.col("best.near_n") >= ratio * F.col("n")
    formed = stored(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("best.near")).alias("form"), F.when(common, F.col("best.near_n")).alias("form_n"),
        ),
        "forms",
    )
    roots = followed(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
